WITH {{newest_sessions}}
SELECT dimension, item, count(*) AS session_count, count(DISTINCT user_id) AS viewers,
    sum(total_watch_time_seconds)::BIGINT AS watch_seconds,
    median(total_watch_time_seconds) AS median_watch_seconds,
    sum(engagement_count)::BIGINT AS engagements
FROM (
    SELECT *, unnest(['device', 'platform', 'country', 'all']) AS dimension,
        unnest([device_type, platform, country_code, '']) AS item
    FROM sessions
)
GROUP BY ALL
