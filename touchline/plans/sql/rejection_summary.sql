WITH failures AS (
    (
        WITH {{posted_events}}
        SELECT '/api/events' AS endpoint, request_id, received_at, refusal FROM match_messages
    )
    UNION ALL
    (
        WITH {{posted_engagements}}
        SELECT '/api/engagements', request_id, received_at, refusal FROM elements
        UNION ALL
        SELECT '/api/engagements', request_id, received_at, [NULL, message] FROM batches
        WHERE message != 'accepted'
    )
)
SELECT endpoint, refusal[1] AS error_field, refusal[2] AS error_message, count(*) AS failures,
    count(DISTINCT request_id) AS requests, min(received_at) AS first_seen_at,
    max(received_at) AS last_seen_at
FROM failures
WHERE refusal IS NOT NULL
GROUP BY ALL
