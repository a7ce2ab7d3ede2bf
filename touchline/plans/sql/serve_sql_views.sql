WITH {{last_hour}},
{{newest_sessions}},
counts(views, row_count) AS (
    SELECT ['v_request_rate', 'v_error_rate', 'v_response_times'], count(DISTINCT endpoint)
    FROM last_hour
    UNION ALL
    SELECT ['v_slow_endpoints'], least(count(DISTINCT (endpoint, method)), 10) FROM last_hour
    UNION ALL
    SELECT ['v_api_health'], 1
    UNION ALL
    SELECT ['v_concurrent_viewers'], count(DISTINCT match_id) FROM sessions
    WHERE left_at IS NULL AND last_heartbeat > TIMESTAMPTZ '2025-05-31 19:55:00+00'
    UNION ALL
    SELECT ['v_engagement_rate'], count(DISTINCT match_id) FROM engagement_events
    WHERE ts > TIMESTAMPTZ '2025-05-31 18:00:00+00'
    UNION ALL
    SELECT ['v_peak_engagement', 'v_viewer_retention'], count(DISTINCT (match_id, game_minute))
    FROM engagement_events
    UNION ALL
    SELECT ['v_engagement_distribution'], count(DISTINCT (match_id, engagement_type))
    FROM engagement_events
    UNION ALL
    SELECT ['v_reaction_breakdown'], count(DISTINCT (match_id, engagement_subtype))
    FROM engagement_events WHERE engagement_type = 'reaction'
    UNION ALL
    SELECT ['v_game_event_impact'], count(DISTINCT (match_id, event_type, game_minute))
    FROM match_events
)
SELECT unnest(views) AS view_name, row_count FROM counts
