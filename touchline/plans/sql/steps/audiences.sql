{{minutes}},
{{presence}},
audiences AS (
    SELECT match_id,
        sum(engagements)::BIGINT AS total_engagements,
        (SELECT max(viewers) FROM presence p WHERE p.match_id = m.match_id) AS peak_viewers,
        arg_min(game_minute, busy_rank) AS peak_game_minute,
        max(engagements) AS peak_engagements
    FROM minutes m
    GROUP BY match_id
)
