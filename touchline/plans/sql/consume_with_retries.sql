WITH {{records}},
bodies AS (
    SELECT *,
        list_filter(
            from_json(headers, '[{"key": "VARCHAR", "value": "VARCHAR"}]'),
            lambda header: header.key = 'retry_count' AND header.value != ''
        )[1].value AS prior,
        (
            SELECT count(*) FROM consumer_flushes f
            WHERE f.outcome = 'error' AND f.topic = r.topic AND f.partition_id = r.partition_id
                AND r.record_offset BETWEEN f.first_offset AND f.last_offset
        ) AS outages
    FROM records r
    WHERE topic IN ('events', 'retry')
),
{{match_messages}},
tried AS (
    SELECT *, coalesce(('0x' || hex(from_base64(prior))[1:2])::INTEGER, 0) AS initial,
        least(outages, greatest(4 - initial, 1))::INTEGER AS failures,
        failures > 0 AND initial + failures > 3 AS dead
    FROM match_messages
)
SELECT topic, partition_id, record_offset, if(reason IS NULL, event_id, NULL) AS event_id,
    CASE WHEN reason IS NOT NULL THEN 'quarantined' WHEN dead THEN 'dead' ELSE 'stored' END
        AS outcome,
    if(reason IS NULL, failures + (NOT dead)::INTEGER, 0) AS attempts,
    if(reason IS NULL, initial + failures, NULL) AS retry_count
FROM tried
