-- From `fields`: the canonical UUIDs in `id_text` and `link_text`, and the time in `time_text`.
identified AS (
    SELECT * EXCLUDE (uuids), uuids[1] AS event_id, uuids[2] AS related_game_event_id
    FROM (
        SELECT *,
            list_transform([lower(id_text), lower(link_text)], lambda id: CASE
                WHEN regexp_replace(id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}', 'U')
                        IN ('U', '{U}', 'urn:uuid:U')
                    OR regexp_full_match(id, '[0-9a-f]{32}')
                THEN regexp_replace(id, 'urn:uuid:|[{}]', '', 'g')::UUID::VARCHAR
            END) AS uuids,
            CASE WHEN regexp_full_match(
                time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
            ) THEN try_cast(regexp_replace(time_text, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)
            END AS sent_at
        FROM fields
    )
)
