WITH {{minutes}}
SELECT match_id, game_minute, users AS active_users,
    arg_min(users, game_minute) OVER (PARTITION BY match_id) AS initial_users,
    100 * users / initial_users AS retention_pct
FROM minutes
