WITH sessions AS (
    SELECT match_id, count(*) AS actions,
        count(*) FILTER (
            date_trunc('second', ts) + INTERVAL 30 DAY > TIMESTAMPTZ '2025-05-31 20:00:00+00'
        ) AS actions_kept,
        date_trunc('second', min(ts)) + INTERVAL 7 DAY > TIMESTAMPTZ '2025-05-31 20:00:00+00'
            AS kept
    FROM engagement_events
    GROUP BY match_id, user_id, session_id
)
SELECT match_id, sum(actions_kept)::BIGINT AS rows_kept,
    sum(actions - actions_kept)::BIGINT AS rows_expired, count(*) FILTER (kept) AS sessions_kept,
    count(*) FILTER (NOT kept) AS sessions_expired, sum(actions)::BIGINT AS rollup_engagements
FROM sessions
GROUP BY match_id
