SELECT match_id, game_minute, engagement_type, date_trunc('minute', ts) AS window_start,
    count(*) AS engagement_count, count(DISTINCT user_id) AS unique_users
FROM engagement_events
GROUP BY ALL
