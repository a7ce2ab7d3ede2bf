WITH {{last_hour}}
SELECT endpoint, method, count(*) AS request_count, avg(response_time_ms) AS avg_ms,
    max(response_time_ms) AS max_ms,
    (row_number() OVER (ORDER BY avg_ms DESC, endpoint, method))::INTEGER AS slow_rank
FROM last_hour
GROUP BY endpoint, method
QUALIFY slow_rank <= 10
