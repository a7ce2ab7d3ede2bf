WITH {{notable}},
actions AS (
    SELECT event_id, match_id, ts, row_number() OVER () AS action_no FROM engagement_events
    WHERE related_game_event_id IS NULL AND engagement_type != 'session'
)
SELECT a.event_id, a.match_id, a.ts, n.event_id AS game_event_id, n.event_type AS game_event_type,
    epoch_ms(a.ts) - epoch_ms(n.ts) AS delay_ms
FROM actions a
LEFT JOIN notable n
    ON n.match_id = a.match_id AND epoch_ms(a.ts) - epoch_ms(n.ts) BETWEEN 1 AND 119999
QUALIFY row_number() OVER (
    PARTITION BY action_no ORDER BY n.ts DESC, n.event_id DESC, n.event_type DESC
) = 1
