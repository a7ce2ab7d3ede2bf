WITH {{flushed_records}}
SELECT topic, partition_id, 1::BIGINT AS flushes, 0::BIGINT AS failed_flushes,
    count(*) - count(reason) AS stored, count(reason) AS quarantined, latest_offset,
    max(record_offset) AS processed_offset, latest_offset - max(record_offset) AS offset_lag
FROM flushed
WHERE flush_no = 1
GROUP BY topic, partition_id, latest_offset
