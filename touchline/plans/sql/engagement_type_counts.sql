SELECT match_id, engagement_type, count(*) AS engagement_count FROM engagement_events GROUP BY ALL
