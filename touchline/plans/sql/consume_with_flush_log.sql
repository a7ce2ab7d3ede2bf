WITH {{flushed_records}}
SELECT topic, partition_id, flush_no, min(record_offset) AS first_offset,
    max(record_offset) AS last_offset, count(*) - count(reason) AS stored,
    count(reason) AS quarantined, max(latest_offset) - max(record_offset) AS offset_lag
FROM flushed
GROUP BY ALL
