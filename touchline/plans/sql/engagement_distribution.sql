SELECT match_id, engagement_type, count(*) AS engagement_count, 100 * count(*) / total AS percentage
FROM (SELECT *, count(*) OVER (PARTITION BY match_id) AS total FROM engagement_events)
GROUP BY match_id, engagement_type, total
