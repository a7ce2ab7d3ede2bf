WITH successes AS (SELECT * FROM consumer_flushes WHERE outcome = 'success')
SELECT topic, partition_id, count(*) AS skipped_records, min(record_offset) AS first_offset,
    max(record_offset) AS last_offset, min(ts) AS oldest_arrival
FROM topic_records r
WHERE (
    SELECT NOT bool_or(f.first_offset <= r.record_offset) FROM successes f
    WHERE f.topic = r.topic AND f.partition_id = r.partition_id AND f.last_offset >= r.record_offset
)
GROUP BY topic, partition_id
