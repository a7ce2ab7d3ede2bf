SELECT topic, outcome, scrape_at, count(*) AS batches_total,
    sum(greatest(last_offset - first_offset + 1, 0))::BIGINT AS records_total
FROM (
    SELECT *, unnest(generate_series(
        TIMESTAMPTZ '2025-05-31 19:00:15+00', TIMESTAMPTZ '2025-05-31 20:00:00+00',
        INTERVAL 15 SECOND
    )) AS scrape_at
    FROM consumer_flushes
)
WHERE flushed_at <= scrape_at
GROUP BY ALL
