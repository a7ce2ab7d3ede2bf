SELECT *, row_number() OVER (ORDER BY avg_ms DESC, endpoint, method) AS slow_rank
FROM (
    SELECT endpoint, method, count(*) AS request_count, avg(response_time_ms) AS avg_ms,
        max(response_time_ms) AS max_ms
    FROM {api_events}
    GROUP BY endpoint, method
    ORDER BY avg_ms DESC, endpoint, method
    LIMIT 10
)
