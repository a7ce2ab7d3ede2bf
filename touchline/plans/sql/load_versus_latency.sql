SELECT date_trunc('minute', ts) AS clock_minute, count(match_id) AS engagements,
    count(DISTINCT match_id) AS active_matches, count(event_type) AS goals,
    count(status_code) AS requests, count(*) FILTER (status_code >= 500) AS server_errors,
    quantile_cont(response_time_ms, 0.95) AS p95_ms
FROM (
    SELECT ts, match_id FROM engagement_events
    UNION ALL BY NAME
    SELECT ts, event_type FROM match_events WHERE event_type = 'goal'
    UNION ALL BY NAME
    SELECT ts, status_code, response_time_ms FROM api_events
    WHERE method = 'POST' AND endpoint IN ('/api/events', '/api/engagements')
)
GROUP BY ALL
