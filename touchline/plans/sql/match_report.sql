WITH {{audiences}},
field AS (
    SELECT match_id, count(*) AS total_events,
        count(*) FILTER (event_type = 'goal' AND team_id = 1) AS home_score,
        count(*) FILTER (event_type = 'goal' AND team_id = 2) AS away_score
    FROM match_events
    GROUP BY match_id
),
uploads AS (
    SELECT match_id, count(status_code) AS api_calls,
        count(*) - count(*) FILTER (status_code IN (200, 201, 202)) AS api_errors
    FROM sender_calls
    GROUP BY match_id
)
SELECT match_id, coalesce(home_score, 0) AS home_score, coalesce(away_score, 0) AS away_score,
    coalesce(total_events, 0) AS total_events, coalesce(total_engagements, 0) AS total_engagements,
    coalesce(peak_viewers, 0) AS peak_viewers,
    coalesce(total_engagements / peak_viewers, 0) AS engagements_per_viewer,
    peak_game_minute, peak_engagements,
    coalesce(api_calls, 0) AS api_calls, coalesce(api_errors, 0) AS api_errors
FROM field FULL JOIN audiences USING (match_id) LEFT JOIN uploads USING (match_id)
