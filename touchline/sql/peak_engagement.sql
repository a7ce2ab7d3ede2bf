SELECT match_id, game_minute, engagement_count AS total_engagements, unique_users,
    row_number() OVER (PARTITION BY match_id ORDER BY engagement_count DESC, game_minute)
        AS busy_rank
FROM {minute_totals}
ORDER BY match_id, busy_rank
