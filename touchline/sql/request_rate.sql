SELECT endpoint, count(*) AS total_requests, count(*) / 3600 AS requests_per_second
FROM {api_events}
GROUP BY endpoint
ORDER BY requests_per_second DESC, endpoint
