WITH {{records}},
bodies AS (
    SELECT * FROM records WHERE topic = 'retry'
    UNION ALL
    SELECT * REPLACE ((body -> '$.event') AS body) FROM records
    WHERE topic = 'dead' AND list_bool_and(list_transform(
        ['failed_at', 'reason', 'event_id', 'match_id', 'event_type'],
        lambda name: coalesce(json_type(body, '$.' || name), 'NULL') IN ('VARCHAR', 'NULL')
    ))
),
{{match_messages}}
SELECT event_id, count(*) OVER (PARTITION BY event_id) AS copies, topic AS source_topic, match_id,
    event_type, team_id::INTEGER AS team_id, game_minute::INTEGER AS game_minute,
    date_trunc('millisecond', coalesce(sent_at, m.ts)) AS ts,
    if(event_id IN (SELECT event_id FROM match_events), 'skipped', 'inserted') AS outcome
FROM match_messages m
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY m.ts, topic, partition_id, record_offset
) = 1
