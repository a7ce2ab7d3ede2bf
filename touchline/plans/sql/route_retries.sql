WITH {{records}},
bodies AS (
    SELECT *,
        list_filter(
            from_json(headers, '[{"key": "VARCHAR", "value": "VARCHAR"}]'),
            lambda header: header.key = 'retry_count' AND header.value != ''
        )[1].value AS prior
    FROM records r
    WHERE topic IN ('events', 'retry') AND EXISTS (
        SELECT 1 FROM consumer_flushes f
        WHERE f.outcome = 'error' AND f.topic = r.topic AND f.partition_id = r.partition_id
            AND r.record_offset BETWEEN f.first_offset AND f.last_offset
    )
),
{{match_messages}}
SELECT topic, partition_id, record_offset, event_id, match_id, event_type,
    coalesce(sent_at, ts) AS original_timestamp,
    1 + coalesce(('0x' || hex(from_base64(prior))[1:2])::INTEGER, 0) AS retry_count,
    if(retry_count <= 3, 'retry', 'dead') AS destination
FROM match_messages
WHERE reason IS NULL
