WITH {{current_values}},
parts(metric, label_value, amount) AS (
    SELECT metric, coalesce(labels ->> ('$.' || name), ''), sample_value
    FROM current_values
    JOIN (VALUES
        ('events_ingested_total', 'event_type'), ('engagements_ingested_total', 'engagement_type'),
        ('proxy_open_connections', 'entrypoint'), ('http_requests_total', 'status'),
        ('produce_errors_total', NULL), ('store_query_errors_total', NULL)
    ) splits(metric, name) USING (metric)
    WHERE metric != 'http_requests_total' OR (labels ->> 'status') SIMILAR TO '[45]..'
    UNION ALL
    VALUES ('produce_errors_total', '', 0), ('store_query_errors_total', '', 0)
)
SELECT metric, label_value, sum(amount) AS total,
    100 * total / nullif(sum(total) OVER (PARTITION BY metric), 0) AS share_percent
FROM parts
GROUP BY metric, label_value
