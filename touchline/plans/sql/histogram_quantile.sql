WITH wanted AS (SELECT 'http_request_duration_seconds_bucket' AS metric, 60 AS span_seconds),
{{increases}},
buckets AS (
    SELECT labels ->> 'path' AS name, eval_at, labels ->> 'le' AS le, sum(increase) AS observed
    FROM increases
    GROUP BY ALL
),
{{bucket_quantiles}}
SELECT name AS path, eval_at, max(value) FILTER (level = 0.5) AS p50_seconds,
    max(value) FILTER (level = 0.95) AS p95_seconds, max(value) FILTER (level = 0.99) AS p99_seconds
FROM quantiles
WHERE name LIKE '/api/%'
GROUP BY ALL
