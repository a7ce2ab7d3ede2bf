WITH wanted AS (SELECT 'http_requests_total' AS metric, unnest([60, 300]) AS span_seconds),
{{increases}}
SELECT span_seconds, eval_at, labels ->> 'path' AS path, sum(rate) AS per_second,
    count(*) AS series_count
FROM increases
WHERE (labels ->> 'path') LIKE '/api/%'
GROUP BY ALL
