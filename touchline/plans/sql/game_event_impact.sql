WITH plays AS (SELECT * FROM match_events),
{{responses}}
SELECT match_id, event_type AS game_event_type, game_minute,
    count(user_id) AS engagement_triggered, count(DISTINCT user_id) AS users_engaged
FROM responses
GROUP BY ALL
