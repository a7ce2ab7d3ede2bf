-- The records of both topics, each with the number of its flush and its partition's newest offset.
{{decoded_topics}},
flushed AS (
    SELECT *, max(record_offset) OVER own AS latest_offset,
        (row_number() OVER (own ORDER BY record_offset) - 1) // if(topic = 'events', 500, 5000) + 1
            AS flush_no
    FROM decoded
    WINDOW own AS (PARTITION BY topic, partition_id)
)
