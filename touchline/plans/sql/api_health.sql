WITH {{last_hour}}
SELECT count(*) AS total_requests,
    count(*) FILTER (status_code // 100 = 2) AS success_2xx,
    count(*) FILTER (status_code // 100 = 3) AS redirect_3xx,
    count(*) FILTER (status_code // 100 = 4) AS client_error_4xx,
    count(*) FILTER (status_code >= 500) AS server_error_5xx,
    avg(if(status_code >= 400, 100, 0)) AS error_rate_percent,
    avg(response_time_ms) AS avg_response_ms,
    quantile_cont(response_time_ms, 0.95) AS p95_response_ms
FROM last_hour
