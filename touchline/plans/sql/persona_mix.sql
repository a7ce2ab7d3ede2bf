WITH tagged AS (
    SELECT *,
        if(json_type(object, '$.persona') = 'VARCHAR', object ->> '$.persona', 'unknown') AS persona
    FROM (SELECT *, try_cast(metadata AS JSON) AS object FROM engagement_events)
)
SELECT persona, engagement_type, count(*) AS engagements, count(DISTINCT user_id) AS unique_users,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY persona) AS share_percent
FROM tagged
GROUP BY persona, engagement_type
