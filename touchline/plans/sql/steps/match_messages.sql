-- From `bodies`: the match message in each JSON value `body`.
fields AS (
    SELECT *,
        coalesce(json_type(body) IN ('OBJECT', 'NULL'), false)
            AND list_bool_and(list_transform(
                ['eventId', 'matchId', 'eventType', 'timestamp', 'playerId'],
                lambda name: coalesce(json_type(body, '$.' || name), 'NULL') IN ('VARCHAR', 'NULL')
            ))
            AND coalesce(json_type(body, '$.teamId'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
            AND try_cast(coalesce(body ->> '$.teamId', '0') AS BIGINT) IS NOT NULL
            AND coalesce(json_type(body, '$.metadata'), 'NULL') IN ('OBJECT', 'NULL') AS readable,
        coalesce(body ->> '$.eventId', '') AS id_text,
        '' AS link_text,
        coalesce(body ->> '$.timestamp', '') AS time_text,
        coalesce(body ->> '$.matchId', '') AS match_id,
        coalesce(body ->> '$.eventType', '') AS event_type,
        coalesce(try_cast(body ->> '$.teamId' AS BIGINT), 0) AS team_id,
        CASE WHEN json_type(body, '$.metadata.minute') IN ('BIGINT', 'UBIGINT')
            THEN coalesce(try_cast(body ->> '$.metadata.minute' AS BIGINT), 0) ELSE 0
        END AS game_minute
    FROM bodies
),
{{ids_and_times}},
match_messages AS (
    SELECT *,
        CASE
            WHEN NOT readable THEN 'unreadable'
            WHEN event_id IS NULL THEN 'bad_event_id'
            WHEN match_id = '' THEN 'missing_match_id'
            WHEN team_id NOT BETWEEN 0 AND 255 THEN 'out_of_range'
            WHEN game_minute NOT BETWEEN 0 AND 255 THEN 'out_of_range'
        END AS reason,
        CASE
            WHEN NOT readable THEN [NULL, 'invalid JSON body']
            WHEN event_id IS NULL THEN ['eventId', 'must be a valid UUID']
            WHEN match_id = '' THEN ['matchId', 'is required']
            WHEN event_type NOT IN (
                'pass', 'shot', 'shot_on_target', 'goal', 'own_goal', 'foul', 'yellow_card',
                'red_card', 'substitution', 'offside', 'corner', 'free_kick', 'penalty',
                'penalty_saved', 'interception', 'tackle', 'save', 'injury', 'var_review',
                'kickoff', 'half_time', 'second_half', 'full_time'
            ) THEN ['eventType', 'must be a valid event type']
            WHEN sent_at IS NULL THEN ['timestamp', 'must be a valid RFC3339 timestamp']
            WHEN team_id NOT IN (1, 2) THEN ['teamId', 'must be 1 or 2']
        END AS refusal
    FROM identified
)
