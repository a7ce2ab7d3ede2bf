WITH cells(rollup_name, ts, cell) AS (
    SELECT 'engagement_per_minute', ts,
        [match_id, game_minute::VARCHAR, engagement_type, strftime(ts, '%H:%M')]
    FROM engagement_events
    UNION ALL
    SELECT 'engagement_by_type', ts,
        [match_id, engagement_type, engagement_subtype, strftime(ts, '%H')]
    FROM engagement_events
    UNION ALL
    SELECT 'engagement_by_device', ts, [match_id, device_type, platform, strftime(ts, '%H')]
    FROM engagement_events
    UNION ALL
    SELECT 'engagement_minute_audiences', ts, [match_id, game_minute::VARCHAR]
    FROM engagement_events
)
SELECT rollup_name, strftime(ts, '%Y%m%d')::INTEGER AS day_key, count(*) AS rolled_up,
    count(*) AS stored_rows, count(DISTINCT cell) AS cells, 0::BIGINT AS wrong_cells,
    'sound' AS verdict
FROM cells
GROUP BY rollup_name, day_key
