WITH recent AS (
    SELECT * FROM api_events
    WHERE status_code BETWEEN 200 AND 299
    QUALIFY row_number() OVER (
        PARTITION BY endpoint ORDER BY ts DESC, event_id DESC, response_time_ms DESC
    ) <= 10000
)
SELECT endpoint, count(*) AS sample_count, min(ts) AS oldest_sample_at,
    round(quantile_cont(response_time_ms, 0.5), 2) AS p50_ms,
    round(quantile_cont(response_time_ms, 0.95), 2) AS p95_ms,
    round(quantile_cont(response_time_ms, 0.99), 2) AS p99_ms
FROM recent
GROUP BY endpoint
