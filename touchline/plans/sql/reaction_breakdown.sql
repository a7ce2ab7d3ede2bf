SELECT match_id, engagement_subtype AS reaction_type, count(*) AS reaction_count
FROM engagement_events
WHERE engagement_type = 'reaction'
GROUP BY ALL
