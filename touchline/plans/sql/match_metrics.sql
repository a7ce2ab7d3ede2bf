WITH plays AS (SELECT * FROM match_events),
{{match_totals}},
{{type_ranks}},
types AS (
    SELECT match_id,
        string_agg(event_type || '=' || event_count, ',' ORDER BY event_type) AS events_by_type
    FROM type_ranks
    GROUP BY match_id
),
recent AS (
    SELECT response_time_ms AS ms FROM api_events
    WHERE method = 'POST' AND endpoint = '/api/events' AND status_code = 202
    ORDER BY ts DESC, event_id DESC, ms DESC
    LIMIT 10000
)
SELECT *,
    (SELECT round(quantile_cont(ms, 0.5), 2) FROM recent) AS p50_ms,
    (SELECT round(quantile_cont(ms, 0.95), 2) FROM recent) AS p95_ms,
    (SELECT round(quantile_cont(ms, 0.99), 2) FROM recent) AS p99_ms
FROM totals JOIN types USING (match_id) JOIN peaks USING (match_id)
