SELECT match_id, date_trunc('minute', ts) AS clock_minute, event_type, count(*) AS event_count
FROM match_events
GROUP BY ALL
