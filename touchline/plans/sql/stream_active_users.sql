SELECT match_id, date_trunc('minute', ts) - to_minutes(back) AS window_start,
    count(*) AS engagements, count(DISTINCT user_id) AS active_users
FROM (SELECT *, unnest(range(5)) AS back FROM engagement_events)
GROUP BY ALL
