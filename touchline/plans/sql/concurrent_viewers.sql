WITH {{newest_sessions}}
SELECT match_id, count(DISTINCT user_id) AS concurrent_viewers,
    count(*) FILTER (device_type = 'mobile') AS mobile_viewers,
    count(*) FILTER (device_type = 'desktop') AS desktop_viewers,
    count(*) FILTER (device_type = 'tablet') AS tablet_viewers,
    count(*) FILTER (device_type = 'tv') AS tv_viewers
FROM sessions
WHERE left_at IS NULL AND last_heartbeat > TIMESTAMPTZ '2025-05-31 19:55:00+00'
GROUP BY match_id
