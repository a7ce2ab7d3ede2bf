WITH tracked AS (
    SELECT match_id, user_id, session_id,
        last([device_type, platform, country_code] ORDER BY ts, device_type, platform, country_code)
            AS screen,
        min(ts) AS joined_at, max(ts) AS last_heartbeat,
        max(ts) FILTER (signal = 'leave') AS leaves,
        max(ts) FILTER (signal IN ('join', 'reconnect')) AS enters,
        count(*) FILTER (engagement_type != 'session') AS engagement_count
    FROM (
        SELECT *, if(engagement_type = 'session', engagement_subtype, NULL) AS signal
        FROM engagement_events
    )
    GROUP BY ALL
)
SELECT match_id, user_id, session_id, screen[1] AS device_type, screen[2] AS platform,
    screen[3] AS country_code, joined_at, last_heartbeat,
    if(enters > leaves, NULL, leaves) AS left_at,
    (epoch_ms(coalesce(left_at, last_heartbeat)) - epoch_ms(joined_at)) // 1000
        AS total_watch_time_seconds,
    engagement_count
FROM tracked
