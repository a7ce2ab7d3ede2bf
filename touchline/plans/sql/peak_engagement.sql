WITH {{minutes}}
SELECT match_id, game_minute, engagements AS total_engagements, users AS unique_users,
    busy_rank::INTEGER AS busy_rank
FROM minutes
