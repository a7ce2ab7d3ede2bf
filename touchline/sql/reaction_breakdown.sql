SELECT match_id, engagement_subtype AS reaction_type, sum(engagement_count) AS reaction_count
FROM {type_counts}
WHERE engagement_type = 'reaction'
GROUP BY match_id, engagement_subtype
ORDER BY match_id, reaction_count DESC, reaction_type
