-- From `plays`: the `totals` and the `peaks` of each match.
totals AS (
    SELECT match_id, count(*) AS total_events,
        count(*) FILTER (event_type = 'goal') AS goals,
        count(*) FILTER (event_type = 'yellow_card') AS yellow_cards,
        count(*) FILTER (event_type = 'red_card') AS red_cards,
        min(ts) AS first_event_at, max(ts) AS last_event_at
    FROM plays
    GROUP BY match_id
),
peaks AS (
    SELECT match_id, date_trunc('minute', ts) AS peak_minute, count(*) AS peak_event_count
    FROM plays
    GROUP BY match_id, peak_minute
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY count(*) DESC, peak_minute) = 1
)
