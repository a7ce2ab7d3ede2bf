-- A live session's newest version is itself recent, so only recent versions are compared.
SELECT match_id, count(DISTINCT user_id) AS concurrent_viewers,
    count_if(newest.device_type = 'mobile') AS mobile_viewers,
    count_if(newest.device_type = 'desktop') AS desktop_viewers,
    count_if(newest.device_type = 'tablet') AS tablet_viewers,
    count_if(newest.device_type = 'tv') AS tv_viewers
FROM (
    SELECT match_id, user_id,
        max(struct(last_heartbeat, left_at, engagement_count, device_type)) AS newest
    FROM {session_versions}
    GROUP BY match_id, user_id, session_id
)
WHERE newest.left_at IS NULL
GROUP BY match_id
