SELECT match_id, count(*) AS total_engagements, count(DISTINCT user_id) AS unique_engaged_users,
    total_engagements / unique_engaged_users AS engagements_per_user,
    total_engagements / 90 AS engagements_per_minute
FROM engagement_events
WHERE ts > TIMESTAMPTZ '2025-05-31 18:00:00+00'
GROUP BY match_id
