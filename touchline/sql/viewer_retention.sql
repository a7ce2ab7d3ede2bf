SELECT *, active_users * 100D / initial_users AS retention_pct
FROM (
    SELECT match_id, game_minute, count(DISTINCT user_id) AS active_users,
        first(count(DISTINCT user_id)) OVER (PARTITION BY match_id ORDER BY game_minute)
            AS initial_users
    FROM {engagement_events}
    GROUP BY match_id, game_minute
)
ORDER BY match_id, game_minute
