WITH {{notable}},
{{players}},
{{minutes}}
SELECT event_id, match_id, ts, game_minute, event_type, team_id, player_id,
    coalesce(player_name, 'Unknown') AS player_name, coalesce(engagements, 0) AS minute_engagements
FROM notable
LEFT JOIN names USING (match_id, team_id, player_id)
LEFT JOIN minutes USING (match_id, game_minute)
