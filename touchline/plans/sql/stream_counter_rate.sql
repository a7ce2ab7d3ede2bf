WITH wanted AS (
    SELECT 60 AS span_seconds, unnest(
        ['events_ingested_total', 'engagements_ingested_total', 'messages_produced_total']
    ) AS metric
),
{{increases}}
SELECT metric, eval_at, sum(rate) AS per_second, count(*) AS series_count
FROM increases
GROUP BY ALL
