WITH times(table_name, at_time, days, key_format) AS (
    SELECT 'match_events', ts, 90, '%Y%m%d' FROM match_events
    UNION ALL SELECT 'engagement_events', ts, 30, '%Y%m%d' FROM engagement_events
    UNION ALL SELECT 'active_sessions', joined_at, 7, '%Y%m%d' FROM active_sessions
    UNION ALL SELECT 'api_events', ts, 90, '%Y%m' FROM api_events
)
SELECT table_name, strftime(at_time, key_format) AS partition_key,
    count(*) FILTER (kept) AS rows_kept, count(*) FILTER (NOT kept) AS rows_expired,
    min(at_time) FILTER (kept) AS oldest_kept
FROM (
    SELECT *,
        date_trunc('second', at_time) + to_days(days) > TIMESTAMPTZ '2025-05-31 20:00:00+00' AS kept
    FROM times
)
GROUP BY ALL
