WITH {{players}},
plays AS (
    SELECT match_id, team_id, player_id, event_id, bool_or(event_type = 'goal') AS scored
    FROM match_events WHERE player_id != ''
    GROUP BY ALL
),
drawn AS (
    SELECT p.match_id, team_id, player_id, count(DISTINCT p.event_id) AS plays,
        count(DISTINCT p.event_id) FILTER (scored) AS goals,
        count(user_id) AS linked_engagements, count(DISTINCT user_id) AS linked_users
    FROM plays p LEFT JOIN engagement_events e ON e.related_game_event_id = p.event_id
    GROUP BY ALL
)
SELECT match_id, team_id, player_id, coalesce(player_name, 'Unknown') AS player_name, plays, goals,
    linked_engagements, linked_users,
    (row_number() OVER (
        PARTITION BY match_id ORDER BY linked_engagements DESC, team_id, player_id
    ))::INTEGER AS player_rank
FROM drawn LEFT JOIN names USING (match_id, team_id, player_id)
