WITH histograms AS (
    SELECT *, histogram || unnest(['_sum', '_count']) AS metric
    FROM (VALUES
        ('http_request_duration_seconds', '$.path'), ('message_size_bytes', '$.topic')
    ) known(histogram, label_path)
),
wanted AS (SELECT metric, 300 AS span_seconds FROM histograms),
{{increases}}
SELECT histogram, coalesce(labels ->> label_path, '') AS label_value, eval_at,
    sum(rate) FILTER (metric = histogram || '_count') AS count_per_second,
    sum(rate) FILTER (metric = histogram || '_sum') / nullif(count_per_second, 0) AS mean_value
FROM increases JOIN histograms USING (metric)
GROUP BY histogram, label_value, eval_at
HAVING count_per_second IS NOT NULL
