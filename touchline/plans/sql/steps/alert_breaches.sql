wanted AS (
    SELECT 300 AS span_seconds, unnest(
        ['http_requests_total', 'http_request_duration_seconds_bucket', 'produce_errors_total']
    ) AS metric
),
{{increases}},
buckets AS (
    SELECT metric AS name, eval_at, labels ->> 'le' AS le, sum(increase) AS observed
    FROM increases WHERE metric LIKE '%bucket'
    GROUP BY ALL
),
{{bucket_quantiles}},
readings(alert, threshold, hold_seconds, eval_at, value) AS (
    SELECT 'HighErrorRate', 0.01, 300, eval_at,
        sum(increase) FILTER ((labels ->> 'status') LIKE '5__') / nullif(sum(increase), 0)
    FROM increases WHERE metric = 'http_requests_total' GROUP BY eval_at
    UNION ALL
    SELECT 'HighLatency', 0.5, 300, eval_at, value FROM quantiles WHERE level = 0.95
    UNION ALL
    SELECT 'ProducerErrors', 0, 60, eval_at, max(increase)
    FROM increases WHERE metric = 'produce_errors_total' GROUP BY eval_at
),
breaches AS (
    SELECT *, epoch(eval_at) - 15 * row_number() OVER (PARTITION BY alert ORDER BY eval_at) AS run
    FROM readings WHERE value > threshold
)
