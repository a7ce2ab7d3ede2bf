WITH stays AS (
    SELECT match_id, min(game_minute) // 15 * 15 AS cohort_minute, max(game_minute) AS last_minute
    FROM engagement_events
    GROUP BY match_id, user_id
)
SELECT match_id, cohort_minute, game_minute,
    count(*) FILTER (last_minute >= game_minute) AS viewers,
    count(*) AS cohort_size, 100 * viewers / cohort_size AS retained_pct
FROM (SELECT *, unnest(range(cohort_minute, 256, 15))::INTEGER AS game_minute FROM stays)
GROUP BY match_id, cohort_minute, game_minute
HAVING viewers > 0
