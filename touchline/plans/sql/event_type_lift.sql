WITH {{minutes}},
baselines AS (SELECT match_id, median(engagements) AS baseline FROM minutes GROUP BY match_id),
pairs AS (
    SELECT event_type, match_id, coalesce(engagements, 0) AS engagements, baseline
    FROM (SELECT DISTINCT event_type, match_id, game_minute FROM match_events)
    JOIN baselines USING (match_id)
    LEFT JOIN minutes USING (match_id, game_minute)
)
SELECT event_type, count(*) AS minute_count, count(DISTINCT match_id) AS match_count,
    avg(engagements) AS avg_engagements, avg(engagements / baseline) AS avg_lift,
    max(engagements / baseline) AS max_lift
FROM pairs
GROUP BY event_type
