-- `batches` has a row per request, and `elements` one per element of the readable ones.
posts AS (
    SELECT request_id, received_at, {{strict_json}} AS post
    FROM (SELECT * RENAME (body AS text) FROM engagement_requests)
),
bodies AS (
    SELECT request_id, received_at, unnest(list) AS body,
        generate_subscripts(list, 1) - 1 AS element_index,
        [
            'event_id', 'related_game_event_id', 'timestamp', 'match_id', 'user_id', 'session_id',
            'engagement_type', 'device_type', 'engagement_subtype', 'platform', 'country_code',
            'content', 'game_minute'
        ] AS paths
    FROM (SELECT *, json_extract(post, '$.events[*]') AS list FROM posts)
),
{{engagement_messages}},
batches AS (
    SELECT request_id, received_at,
        CASE
            WHEN coalesce(json_type(post), '') NOT IN ('OBJECT', 'NULL')
                OR coalesce(json_type(post, '$.events'), 'NULL') NOT IN ('ARRAY', 'NULL')
                OR request_id IN (SELECT request_id FROM engagement_messages WHERE NOT readable)
            THEN 'invalid JSON body'
            WHEN request_id NOT IN (SELECT request_id FROM bodies) THEN 'no events provided'
            ELSE 'accepted'
        END AS message
    FROM posts
),
elements AS (
    SELECT *,
        CASE
            WHEN event_id IS NULL THEN ['event_id', 'must be a valid UUID']
            WHEN match_id = '' THEN ['match_id', 'is required']
            WHEN user_id = '' THEN ['user_id', 'is required']
            WHEN session_id = '' THEN ['session_id', 'is required']
            WHEN engagement_type NOT IN (
                'reaction', 'comment', 'video_action', 'share', 'prediction', 'click', 'session'
            ) THEN ['engagement_type', 'must be a valid engagement type']
            WHEN link_text != '' AND related_game_event_id IS NULL
                THEN ['related_game_event_id', 'must be a valid UUID']
            WHEN game_minute NOT BETWEEN 0 AND 120 THEN ['game_minute', 'must be between 0 and 120']
        END AS refusal
    FROM engagement_messages
    WHERE request_id IN (SELECT request_id FROM batches WHERE message = 'accepted')
)
