WITH {{decoded_topics}}
SELECT topic, partition_id, record_offset, reason, ts AS arrived_at,
    octet_length(record_value) AS value_bytes
FROM decoded
WHERE reason IS NOT NULL
