SELECT *, try_divide(engagement_count * 100D, sum(engagement_count) OVER (PARTITION BY match_id))
    AS percentage
FROM (
    SELECT match_id, engagement_type, sum(engagement_count) AS engagement_count
    FROM {type_counts}
    GROUP BY match_id, engagement_type
)
ORDER BY match_id, engagement_count DESC, engagement_type
