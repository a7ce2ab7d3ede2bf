-- Each row of `plays` with every engagement that responds to it, or once with nulls.
responses AS (
    SELECT p.*, e.user_id, e.engagement_type, e.ts AS engaged_at
    FROM plays p
    LEFT JOIN engagement_events e
        ON e.match_id = p.match_id
        AND e.game_minute - p.game_minute IN (0, 1)
        AND epoch_us(e.ts) - epoch_us(p.ts) BETWEEN 1 AND 119999999
)
