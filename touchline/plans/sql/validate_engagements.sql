WITH {{posted_engagements}}
SELECT request_id, element_index::INTEGER AS element_index, refusal[1] AS error_field,
    refusal[2] AS error_message
FROM elements WHERE refusal IS NOT NULL
UNION ALL BY NAME
SELECT request_id, element_index::INTEGER AS element_index, event_id, match_id, user_id, session_id,
    engagement_type, related_game_event_id, game_minute::INTEGER AS game_minute,
    if(device_type IN ('mobile', 'desktop', 'tablet', 'tv'), device_type, 'unknown') AS device_type,
    coalesce(sent_at, received_at) AS ts
FROM elements WHERE refusal IS NULL
