WITH {{alert_breaches}}
SELECT alert, min(eval_at) AS active_at, active_at + to_seconds(hold_seconds) AS fired_at,
    max(eval_at) AS last_breach_at, max(value) AS peak_value
FROM breaches
GROUP BY alert, hold_seconds, run
HAVING fired_at <= last_breach_at
