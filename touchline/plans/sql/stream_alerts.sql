WITH {{alert_breaches}},
runs AS (
    SELECT alert, min(eval_at) AS active_at, active_at + to_seconds(hold_seconds) AS due_at,
        max(eval_at) + INTERVAL 15 SECOND AS over_at
    FROM breaches
    GROUP BY alert, hold_seconds, run
)
SELECT alert, active_at, if(due_at < over_at, due_at, NULL) AS fired_at,
    if(over_at <= TIMESTAMPTZ '2025-05-31 20:00:00+00', over_at, NULL) AS ended_at,
    CASE
        WHEN ended_at IS NULL THEN if(fired_at IS NULL, 'pending', 'firing')
        ELSE if(fired_at IS NULL, 'cancelled', 'resolved')
    END AS state,
    if(alert = 'HighLatency', 'warning', 'critical') AS severity
FROM runs
