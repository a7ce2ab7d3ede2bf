WITH waits AS (
    SELECT r.topic, ts, min(flushed_at) AS stored_at, epoch_ms(stored_at) - epoch_ms(ts) AS wait_ms
    FROM topic_records r
    LEFT JOIN (SELECT * FROM consumer_flushes WHERE outcome = 'success') f
        ON f.topic = r.topic AND f.partition_id = r.partition_id
        AND record_offset BETWEEN first_offset AND last_offset
    GROUP BY r.topic, r.partition_id, record_offset, ts
),
arrivals AS (
    SELECT topic, date_trunc('minute', ts) AS clock_minute, count(*) AS arrived,
        count(*) - count(stored_at) AS never_stored
    FROM waits
    GROUP BY ALL
),
writes AS (
    SELECT topic, date_trunc('minute', stored_at) AS clock_minute, count(*) AS stored,
        count(*) FILTER (wait_ms < 1000) AS under_1s, avg(wait_ms) AS avg_wait_ms,
        max(wait_ms) AS max_wait_ms
    FROM waits
    WHERE stored_at IS NOT NULL
    GROUP BY ALL
)
SELECT topic, clock_minute, coalesce(arrived, 0) AS arrived,
    coalesce(never_stored, 0) AS never_stored, coalesce(stored, 0) AS stored,
    coalesce(under_1s, 0) AS under_1s, avg_wait_ms, max_wait_ms
FROM arrivals FULL JOIN writes USING (topic, clock_minute)
