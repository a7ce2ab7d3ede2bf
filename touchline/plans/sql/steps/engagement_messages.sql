-- From `bodies`: the engagement message in each JSON value `body`. The list `paths` spells its
-- fields: id, link, time, match, user, session, type, device, four more texts, and the minute.
fields AS (
    SELECT * EXCLUDE (texts, kinds),
        coalesce(json_type(body) IN ('OBJECT', 'NULL'), false)
            AND list_has_all(['VARCHAR', 'NULL'], kinds[1:12])
            AND kinds[13] IN ('BIGINT', 'UBIGINT', 'NULL')
            AND (texts[13] = '' OR try_cast(texts[13] AS BIGINT) IS NOT NULL)
            AND coalesce(json_type(body, '$.metadata'), 'NULL') IN ('OBJECT', 'NULL') AS readable,
        texts[1] AS id_text, texts[2] AS link_text, texts[3] AS time_text, texts[4] AS match_id,
        texts[5] AS user_id, texts[6] AS session_id, texts[7] AS engagement_type,
        texts[8] AS device_type, coalesce(try_cast(texts[13] AS BIGINT), 0) AS game_minute
    FROM (
        SELECT *,
            list_transform(paths, lambda p: coalesce(body ->> ('$.' || p), '')) AS texts,
            list_transform(paths, lambda p: coalesce(json_type(body, '$.' || p), 'NULL')) AS kinds
        FROM bodies
    )
),
{{ids_and_times}},
engagement_messages AS (SELECT * FROM identified)
