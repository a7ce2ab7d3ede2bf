WITH wanted AS (
    SELECT 300 AS span_seconds,
        unnest(['http_requests_total', 'messages_produced_total', 'produce_errors_total']) AS metric
),
{{increases}},
instants AS (
    SELECT DISTINCT to_timestamp(15 * (tick + ahead)) AS eval_at
    FROM (
        SELECT (epoch_us(ts) + 14999999) // 15000000 AS tick, unnest(range(20)) AS ahead
        FROM metric_samples
    )
),
sides AS (
    SELECT eval_at, unnest(['http', 'producer']) AS ratio_name,
        unnest([
            sum(rate) FILTER (metric = 'http_requests_total' AND (labels ->> 'status') LIKE '5__'),
            sum(rate) FILTER (metric = 'produce_errors_total')
        ]) AS errors,
        unnest([
            sum(rate) FILTER (metric = 'http_requests_total'),
            sum(rate) FILTER (metric = 'messages_produced_total')
        ]) AS total
    FROM instants LEFT JOIN increases USING (eval_at)
    WHERE eval_at <= TIMESTAMPTZ '2025-05-31 20:00:00+00'
    GROUP BY eval_at
)
SELECT ratio_name, eval_at, coalesce(errors, 0) AS errors_per_second,
    coalesce(total, 0) AS total_per_second,
    coalesce(100 * errors / nullif(total, 0), 0) AS error_percent
FROM sides
