WITH {{records}},
bodies AS (
    SELECT *,
        [
            'eventId', 'relatedGameEventId', 'timestamp', 'matchId', 'userId', 'sessionId',
            'engagementType', 'deviceType', 'engagementSubtype', 'platform', 'countryCode',
            'content', 'gameMinute'
        ] AS paths,
        coalesce(body ->> 'engagementSubtype', '') AS subtype
    FROM records WHERE topic = 'engagements'
),
{{engagement_messages}},
actions AS (
    SELECT * FROM engagement_messages
    WHERE readable AND event_id IS NOT NULL AND match_id != '' AND user_id != ''
        AND game_minute BETWEEN 0 AND 255
)
SELECT 'v_peak_engagement' AS view_name, match_id, game_minute::VARCHAR AS item,
    count(*) AS engagement_count, count(*) AS stored_rows, count(DISTINCT user_id) AS unique_users,
    NULL::DOUBLE AS percentage
FROM actions
GROUP BY match_id, game_minute
UNION ALL
SELECT 'v_engagement_distribution', match_id, engagement_type, count(*), count(*), NULL,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY match_id)
FROM actions
GROUP BY match_id, engagement_type
UNION ALL
SELECT 'v_reaction_breakdown', match_id, subtype, count(*), count(*), NULL, NULL
FROM actions
WHERE engagement_type = 'reaction'
GROUP BY match_id, subtype
