presence AS (
    SELECT match_id, game_minute, count(*) AS viewers
    FROM (
        SELECT match_id, unnest(generate_series(min(game_minute), max(game_minute))) AS game_minute
        FROM engagement_events
        GROUP BY match_id, user_id
    )
    GROUP BY ALL
)
