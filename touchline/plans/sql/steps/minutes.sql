minutes AS (
    SELECT match_id, game_minute, count(*) AS engagements, count(DISTINCT user_id) AS users,
        row_number() OVER (PARTITION BY match_id ORDER BY count(*) DESC, game_minute) AS busy_rank
    FROM engagement_events
    GROUP BY match_id, game_minute
)
