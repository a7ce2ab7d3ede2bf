WITH originals AS (
    SELECT * FROM match_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts, event_type) = 1
),
delays AS (
    SELECT m.event_type AS game_event_type, engagement_type, epoch_ms(e.ts) - epoch_ms(m.ts) AS ms,
        if(ms > 0 AND ms < 120000, ms, NULL) AS timely_ms
    FROM engagement_events e JOIN originals m ON e.related_game_event_id = m.event_id
)
SELECT game_event_type, engagement_type, count(*) AS linked, count(timely_ms) AS timely,
    quantile_cont(timely_ms, 0.5) AS p50_delay_ms, quantile_cont(timely_ms, 0.95) AS p95_delay_ms
FROM delays
GROUP BY ALL
