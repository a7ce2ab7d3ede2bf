hourly AS (
    SELECT date_trunc('hour', ts) AS hour_start, endpoint, method, count(*) AS request_count,
        count(*) FILTER (status_code >= 400) AS error_count,
        avg(ms) AS avg_response_time,
        quantile_cont(ms, 0.5) AS p50_response_time,
        quantile_cont(ms, 0.95) AS p95_response_time,
        quantile_cont(ms, 0.99) AS p99_response_time,
        max(ms) AS max_response_time,
        sum(request_size_bytes)::BIGINT AS total_request_bytes,
        sum(response_size_bytes)::BIGINT AS total_response_bytes
    FROM (SELECT *, response_time_ms AS ms FROM api_events)
    GROUP BY ALL
)
