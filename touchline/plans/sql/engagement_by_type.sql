SELECT match_id, engagement_type, engagement_subtype, date_trunc('hour', ts) AS hour_start,
    count(*) AS total_count, count(DISTINCT user_id) AS unique_users
FROM engagement_events
GROUP BY ALL
