WITH {{last_hour}}
SELECT endpoint, count(*) AS total_requests, total_requests / 3600 AS requests_per_second
FROM last_hour
GROUP BY endpoint
