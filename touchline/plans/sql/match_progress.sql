WITH {{minutes}},
{{presence}},
marks AS (
    SELECT match_id, unnest(generate_series(0, max(game_minute), 15))::INTEGER AS game_minute
    FROM (
        SELECT match_id, game_minute FROM match_events
        UNION ALL SELECT match_id, game_minute FROM minutes
    )
    GROUP BY match_id
),
scores AS (
    SELECT m.match_id, m.game_minute, count(*) FILTER (team_id = 1) AS home_score,
        count(*) FILTER (team_id = 2) AS away_score
    FROM marks m
    LEFT JOIN match_events e
        ON e.match_id = m.match_id AND e.event_type = 'goal' AND e.game_minute <= m.game_minute
    GROUP BY ALL
)
SELECT scores.*, coalesce(viewers, 0) AS viewers, coalesce(engagements, 0) AS engagements
FROM scores
LEFT JOIN presence USING (match_id, game_minute)
LEFT JOIN minutes USING (match_id, game_minute)
