WITH conflicts AS (
    SELECT match_id FROM (SELECT DISTINCT * FROM engagement_events)
    GROUP BY match_id, event_id
    HAVING count(*) > 1
),
homes AS (
    SELECT event_id AS related_game_event_id, list(match_id) AS matches FROM match_events
    GROUP BY event_id
)
SELECT match_id, count(*) AS total_rows, count(*) - count(DISTINCT event_id) AS surplus_rows,
    (SELECT count(*) FROM conflicts c WHERE c.match_id = e.match_id) AS conflicting_ids,
    count(*) FILTER (engagement_type NOT IN (
        'reaction', 'comment', 'video_action', 'share', 'prediction', 'click', 'session'
    )) AS unlisted_types,
    count(*) FILTER (device_type NOT IN ('mobile', 'desktop', 'tablet', 'tv', 'unknown'))
        AS unlisted_devices,
    count(*) FILTER (game_minute > 120) AS minutes_over_120,
    count(*) FILTER (session_id = '') AS empty_sessions,
    count(related_game_event_id) - count(matches) AS dangling_links,
    count(*) FILTER (NOT list_contains(matches, match_id)) AS foreign_links,
    match_id IN (SELECT match_id FROM match_events) AS has_match_events
FROM engagement_events e LEFT JOIN homes USING (related_game_event_id)
GROUP BY match_id
