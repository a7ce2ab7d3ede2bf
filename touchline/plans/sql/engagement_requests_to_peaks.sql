WITH {{posted_engagements}}
SELECT match_id, game_minute::INTEGER AS game_minute, count(*) AS total_engagements,
    count(DISTINCT user_id) AS unique_users,
    (row_number() OVER (PARTITION BY match_id ORDER BY count(*) DESC, game_minute))::INTEGER
        AS busy_rank
FROM elements
WHERE refusal IS NULL
GROUP BY match_id, elements.game_minute
