WITH {{posted_events}}
SELECT request_id, 400 AS http_status, refusal[1] AS error_field, refusal[2] AS error_message
FROM match_messages WHERE refusal IS NOT NULL
UNION ALL BY NAME
SELECT request_id, 202 AS http_status, event_id, match_id, event_type, team_id::INTEGER AS team_id,
    sent_at AS ts
FROM match_messages WHERE refusal IS NULL
