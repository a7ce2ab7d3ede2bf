WITH observed(histogram, topic, ts, amount, bounds) AS (
    SELECT 'message_size_bytes', topic, ts, coalesce(octet_length(record_value), 0),
        '100 500 1000 5000 10000 50000 100000 +Inf'
    FROM topic_records
    UNION ALL
    SELECT 'batch_rows', topic, flushed_at, greatest(last_offset - first_offset + 1, 0),
        '1 10 50 100 500 1000 5000 10000 +Inf'
    FROM consumer_flushes
    UNION ALL
    SELECT 'flush_duration_seconds', topic, flushed_at, duration_ms / 1000,
        '0.01 0.05 0.1 0.25 0.5 1 2.5 5 10 +Inf'
    FROM consumer_flushes
),
seen AS (
    SELECT *, unnest(generate_series(
        TIMESTAMPTZ '2025-05-31 19:01:00+00', TIMESTAMPTZ '2025-05-31 20:00:00+00',
        INTERVAL 1 MINUTE
    )) AS scrape_at
    FROM observed
)
SELECT histogram, topic, scrape_at, le, count(*) FILTER (amount <= le::DOUBLE) AS bucket_count,
    count(*) AS observations, sum(amount) AS total
FROM (SELECT *, unnest(split(bounds, ' ')) AS le FROM seen WHERE ts <= scrape_at)
GROUP BY ALL
