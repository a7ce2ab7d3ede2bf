sessions AS (
    SELECT * FROM active_sessions
    QUALIFY row_number() OVER (
        PARTITION BY match_id, user_id, session_id
        ORDER BY last_heartbeat DESC, left_at DESC NULLS LAST, engagement_count DESC,
            device_type DESC, platform DESC, country_code DESC, joined_at DESC,
            total_watch_time_seconds DESC
    ) = 1
)
