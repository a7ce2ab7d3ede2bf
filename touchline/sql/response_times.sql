-- Latencies are whole milliseconds, so an hour has few different ones however many requests it has.
SELECT endpoint, total_requests, avg_ms, levels[0] AS p50_ms, levels[1] AS p95_ms,
    levels[2] AS p99_ms, max_ms
FROM (
    SELECT endpoint, count(*) AS total_requests, avg(response_time_ms) AS avg_ms,
        percentile(response_time_ms, array(0.5, 0.95, 0.99)) AS levels,
        max(response_time_ms) AS max_ms
    FROM {api_events}
    GROUP BY endpoint
)
ORDER BY avg_ms DESC, endpoint
