SELECT m.*, count(user_id) AS linked_engagements, count(DISTINCT user_id) AS linked_users
FROM (SELECT DISTINCT match_id, event_id, event_type, game_minute FROM match_events) m
LEFT JOIN engagement_events e ON e.related_game_event_id = m.event_id
GROUP BY ALL
