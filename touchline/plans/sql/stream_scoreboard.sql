SELECT match_id,
    count(DISTINCT event_id) FILTER (event_type = 'goal' AND team_id = 1) AS home_score,
    count(DISTINCT event_id) FILTER (event_type = 'goal' AND team_id = 2) AS away_score,
    count(DISTINCT event_id) FILTER (event_type = 'yellow_card') AS yellow_cards,
    count(DISTINCT event_id) FILTER (event_type = 'red_card') AS red_cards,
    arg_max(
        event_type, list_position(['kickoff', 'half_time', 'second_half', 'full_time'], event_type)
    ) AS phase,
    max(ts) AS last_event_at, max(game_minute) AS latest_game_minute
FROM match_events
GROUP BY match_id
