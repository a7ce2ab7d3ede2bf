WITH {{presence}},
visits AS (
    SELECT *, lag(game_minute) OVER own AS minute_before, lead(game_minute) OVER own AS minute_after
    FROM (SELECT DISTINCT match_id, user_id, game_minute FROM engagement_events)
    WINDOW own AS (PARTITION BY match_id, user_id ORDER BY game_minute)
),
minutes AS (
    SELECT match_id, game_minute, count(*) AS active_users,
        count(*) FILTER (minute_before IS NULL) AS first_seen,
        count(*) FILTER (minute_before = game_minute - 1) AS stayed,
        count(*) FILTER (minute_before < game_minute - 1) AS returned,
        count(*) FILTER (minute_after IS NULL) AS last_seen
    FROM visits
    GROUP BY ALL
)
SELECT minutes.*, viewers AS viewers_present,
    (sum(first_seen) OVER (PARTITION BY match_id ORDER BY game_minute))::BIGINT AS reach
FROM minutes JOIN presence USING (match_id, game_minute)
