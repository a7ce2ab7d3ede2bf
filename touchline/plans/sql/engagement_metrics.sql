WITH {{minutes}},
entries AS (
    SELECT match_id, unnest([
        ['type', engagement_type, ''], ['subtype', engagement_type, engagement_subtype],
        ['device', device_type, ''], ['platform', platform, ''], ['country', country_code, '']
    ]) AS entry
    FROM engagement_events
)
SELECT match_id, 'total' AS section, '' AS item, '' AS sub_item, count(*) AS engagements,
    count(DISTINCT user_id) AS unique_users
FROM engagement_events GROUP BY match_id
UNION ALL
SELECT match_id, entry[1], entry[2], entry[3], count(*), NULL FROM entries GROUP BY match_id, entry
UNION ALL
SELECT match_id, 'timeline', game_minute::VARCHAR, '', engagements, users FROM minutes
UNION ALL
SELECT match_id, 'peak', game_minute::VARCHAR, '', engagements, users FROM minutes
WHERE busy_rank = 1
