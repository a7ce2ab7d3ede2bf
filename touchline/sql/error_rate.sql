SELECT endpoint, count(*) AS total_requests, count_if(status_code >= 400) AS error_count,
    error_count * 100D / total_requests AS error_rate_percent
FROM {api_events}
GROUP BY endpoint
ORDER BY error_rate_percent DESC, endpoint
