SELECT match_id, count(*) AS total_engagements, count(DISTINCT user_id) AS unique_engaged_users,
    total_engagements / unique_engaged_users AS engagements_per_user,
    total_engagements / {regular_minutes} AS engagements_per_minute
FROM {engagement_events}
GROUP BY match_id
