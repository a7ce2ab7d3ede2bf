WITH moments AS (
    SELECT match_id, user_id, session_id, ts,
        bool_or(engagement_type = 'session' AND engagement_subtype = 'leave') AS leaves,
        bool_or(engagement_type = 'session' AND engagement_subtype IN ('join', 'reconnect'))
            AS enters
    FROM engagement_events
    GROUP BY ALL
),
silences AS (
    SELECT match_id, user_id, session_id, ts AS last_seen_at,
        ts + INTERVAL 5 MINUTE AS timed_out_at, lead(ts) OVER so_far AS resumed_at,
        max(ts) FILTER (leaves) OVER so_far AS left_at,
        max(ts) FILTER (enters) OVER so_far AS entered_at
    FROM moments
    WINDOW so_far AS (PARTITION BY match_id, user_id, session_id ORDER BY ts)
)
SELECT * EXCLUDE (left_at, entered_at) FROM silences
WHERE (left_at IS NULL OR entered_at > left_at)
    AND timed_out_at <= TIMESTAMPTZ '2025-05-31 20:00:00+00'
    AND (resumed_at IS NULL OR resumed_at > timed_out_at)
