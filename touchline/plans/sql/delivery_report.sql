SELECT match_id, count(status_code) AS api_calls, count(*) FILTER (NOT ok) AS api_errors,
    100 * api_errors / nullif(api_calls, 0) AS error_percent,
    avg(latency_ms) FILTER (status_code IS NOT NULL) AS avg_latency_ms,
    sum(if(ok AND endpoint = '/api/events', event_count, 0))::BIGINT AS events_delivered,
    sum(if(ok AND endpoint = '/api/engagements', event_count, 0))::BIGINT AS engagements_delivered
FROM (SELECT *, coalesce(status_code IN (200, 201, 202), false) AS ok FROM sender_calls)
GROUP BY match_id
