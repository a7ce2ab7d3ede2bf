SELECT match_id, date_trunc('minute', ts) AS clock_minute, count(*) AS engagement_count
FROM engagement_events
GROUP BY ALL
