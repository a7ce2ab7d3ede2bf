SELECT match_id, (count(*) OVER so_far)::INTEGER AS goal_no, event_id, ts, game_minute, team_id,
    count(*) FILTER (team_id = 1) OVER so_far AS home_score,
    count(*) FILTER (team_id = 2) OVER so_far AS away_score
FROM match_events
WHERE event_type = 'goal' AND team_id IN (1, 2)
WINDOW so_far AS (
    PARTITION BY match_id ORDER BY ts, event_id, team_id, game_minute ROWS UNBOUNDED PRECEDING
)
