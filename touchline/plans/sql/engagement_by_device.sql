SELECT match_id, device_type, platform, date_trunc('hour', ts) AS hour_start,
    count(*) AS engagement_count, count(DISTINCT user_id) AS unique_users
FROM engagement_events
GROUP BY ALL
