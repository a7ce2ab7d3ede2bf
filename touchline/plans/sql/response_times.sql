WITH {{last_hour}}
SELECT endpoint, count(*) AS total_requests, avg(response_time_ms) AS avg_ms,
    quantile_cont(response_time_ms, 0.5) AS p50_ms,
    quantile_cont(response_time_ms, 0.95) AS p95_ms,
    quantile_cont(response_time_ms, 0.99) AS p99_ms,
    max(response_time_ms) AS max_ms
FROM last_hour
GROUP BY endpoint
