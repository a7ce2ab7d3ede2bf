WITH parsed AS (
    SELECT *,
        list_transform(['$.minute', '$.score_home', '$.score_away'], lambda p: if(
            json_type(object, p) IN ('BIGINT', 'UBIGINT'), try_cast(object ->> p AS BIGINT), NULL
        )) AS integers,
        list_transform(
            ['$.assist', '$.severity', '$.reason', '$.player_in', '$.player_out'],
            lambda p: if(json_type(object, p) = 'VARCHAR', object ->> p, NULL)
        ) AS texts,
        if(event_type = 'substitution', 'Player', NULL) AS unnamed
    FROM (SELECT *, try_cast(metadata AS JSON) AS object FROM match_events)
)
SELECT event_id, match_id, event_type, ts, integers[1] AS meta_minute, integers[2] AS score_home,
    integers[3] AS score_away, texts[1] AS assist,
    if(json_type(object, '$.on_target') = 'BOOLEAN', (object ->> '$.on_target') = 'true', NULL)
        AS on_target,
    if(
        json_type(object, '$.distance_meters') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        try_cast(object ->> '$.distance_meters' AS DOUBLE), NULL
    ) AS distance_meters,
    texts[2] AS severity, texts[3] AS reason,
    coalesce(texts[4], unnamed) AS player_in, coalesce(texts[5], unnamed) AS player_out
FROM parsed
