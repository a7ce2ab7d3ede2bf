WITH {{minutes}}
SELECT match_id, game_minute, engagements AS engagement_count, users AS unique_users
FROM minutes
WHERE busy_rank = 1
