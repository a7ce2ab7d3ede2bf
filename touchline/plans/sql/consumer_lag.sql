WITH ends AS (
    SELECT topic, partition_id, min(record_offset) AS earliest, max(record_offset) AS latest_offset,
        (
            SELECT max(last_offset) FROM consumer_flushes f
            WHERE f.outcome = 'success' AND f.topic = r.topic AND f.partition_id = r.partition_id
        ) AS processed_offset
    FROM topic_records r
    GROUP BY topic, partition_id
)
SELECT topic, partition_id, latest_offset, processed_offset,
    CASE WHEN processed_offset IS NULL THEN latest_offset - earliest + 1
        ELSE greatest(latest_offset - processed_offset, 0)
    END AS offset_lag
FROM ends
