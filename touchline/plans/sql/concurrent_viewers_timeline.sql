WITH {{newest_sessions}},
spans AS (
    SELECT *, coalesce(left_at, last_heartbeat + INTERVAL 5 MINUTE) AS ends_at FROM sessions
),
ticks AS (
    SELECT *,
        unnest(range(date_trunc('minute', joined_at), ends_at, INTERVAL 1 MINUTE)) AS clock_minute
    FROM spans
)
SELECT match_id, clock_minute, count(DISTINCT user_id) AS viewers, count(*) AS open_sessions
FROM ticks
WHERE clock_minute >= joined_at
GROUP BY ALL
