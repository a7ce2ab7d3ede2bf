SELECT count(*) AS total_requests,
    count_if(status_code BETWEEN 200 AND 299) AS success_2xx,
    count_if(status_code BETWEEN 300 AND 399) AS redirect_3xx,
    count_if(status_code BETWEEN 400 AND 499) AS client_error_4xx,
    count_if(status_code >= 500) AS server_error_5xx,
    try_divide(count_if(status_code >= 400) * 100D, count(*)) AS error_rate_percent,
    avg(response_time_ms) AS avg_response_ms,
    percentile(response_time_ms, 0.95) AS p95_response_ms
FROM {api_events}
