WITH questions(as_of, stored_until) AS (
    VALUES (TIMESTAMPTZ '2025-05-31 19:30:00+00', TIMESTAMPTZ '2025-05-31 19:30:00+00'),
        (TIMESTAMPTZ '2025-05-31 20:00:00+00', 'infinity'),
        (TIMESTAMPTZ '2025-05-31 20:30:00+00', 'infinity')
),
calls AS (
    SELECT * FROM questions JOIN api_events ON ts <= stored_until AND ts > as_of - INTERVAL 1 HOUR
),
actions AS (SELECT * FROM questions JOIN engagement_events ON ts <= stored_until),
plays AS (SELECT * FROM questions JOIN match_events ON ts <= stored_until),
sessions AS (
    SELECT * FROM questions JOIN active_sessions ON last_heartbeat <= stored_until
    QUALIFY row_number() OVER (
        PARTITION BY as_of, match_id, user_id, session_id
        ORDER BY last_heartbeat DESC, left_at DESC NULLS LAST
    ) = 1
),
responses AS (
    SELECT as_of, match_id, count(*) AS pairs FROM plays p JOIN actions e USING (as_of, match_id)
    WHERE e.game_minute - p.game_minute IN (0, 1)
        AND epoch_us(e.ts) - epoch_us(p.ts) BETWEEN 1 AND 119999999
    GROUP BY ALL
),
slowest AS (
    SELECT as_of, endpoint, count(*) AS requests FROM calls
    GROUP BY as_of, endpoint, method
    QUALIFY row_number() OVER (
        PARTITION BY as_of ORDER BY avg(response_time_ms) DESC, endpoint, method
    ) <= 10
),
answers(as_of, views, subject, row_count, total) AS (
    SELECT as_of, ['v_request_rate', 'v_error_rate', 'v_response_times'], endpoint, 1, count(*)
    FROM calls GROUP BY ALL
    UNION ALL
    SELECT as_of, ['v_api_health'], '', 1, count(endpoint)
    FROM questions LEFT JOIN calls USING (as_of) GROUP BY ALL
    UNION ALL
    SELECT as_of, ['v_slow_endpoints'], endpoint, count(*), sum(requests) FROM slowest GROUP BY ALL
    UNION ALL
    SELECT as_of, ['v_concurrent_viewers'], match_id, 1, count(DISTINCT user_id) FROM sessions
    WHERE left_at IS NULL AND last_heartbeat > as_of - INTERVAL 5 MINUTE GROUP BY ALL
    UNION ALL
    SELECT as_of, ['v_engagement_rate'], match_id, 1, count(*) FROM actions
    WHERE ts > as_of - INTERVAL 2 HOUR GROUP BY ALL
    UNION ALL
    SELECT as_of, ['v_peak_engagement'], match_id, count(DISTINCT game_minute), count(*)
    FROM actions GROUP BY ALL
    UNION ALL
    SELECT as_of, ['v_viewer_retention'], match_id, count(DISTINCT game_minute),
        count(DISTINCT (game_minute, user_id))
    FROM actions GROUP BY ALL
    UNION ALL
    SELECT as_of, ['v_engagement_distribution'], match_id, count(DISTINCT engagement_type), count(*)
    FROM actions GROUP BY ALL
    UNION ALL
    SELECT as_of, ['v_reaction_breakdown'], match_id, count(DISTINCT engagement_subtype), count(*)
    FROM actions WHERE engagement_type = 'reaction' GROUP BY ALL
    UNION ALL
    SELECT as_of, ['v_game_event_impact'], match_id, count(DISTINCT (event_type, game_minute)),
        coalesce(max(pairs), 0)
    FROM plays LEFT JOIN responses USING (as_of, match_id) GROUP BY ALL
)
SELECT as_of, unnest(views) AS view_name, subject, row_count::BIGINT AS row_count,
    total::BIGINT AS total
FROM answers
