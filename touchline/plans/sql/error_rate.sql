WITH {{last_hour}}
SELECT endpoint, count(*) AS total_requests, count(*) FILTER (status_code >= 400) AS error_count,
    100 * error_count / total_requests AS error_rate_percent
FROM last_hour
GROUP BY endpoint
