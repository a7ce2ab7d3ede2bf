WITH {{notable}},
plays AS (SELECT DISTINCT match_id, event_id, event_type, game_minute, ts FROM notable),
{{responses}}
SELECT match_id, event_id, event_type, game_minute, ts, count(user_id) AS engagement_triggered,
    count(*) FILTER (engagement_type = 'reaction') AS reactions,
    min(engaged_at) AS first_engagement_at
FROM responses
GROUP BY ALL
