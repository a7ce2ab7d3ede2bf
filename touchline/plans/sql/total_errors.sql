WITH {{current_values}}
SELECT
    coalesce(sum(sample_value) FILTER (metric = 'produce_errors_total'), 0) AS producer_errors,
    coalesce(sum(sample_value) FILTER (metric = 'store_query_errors_total'), 0) AS query_errors,
    coalesce(sum(sample_value) FILTER (
        metric = 'http_requests_total' AND (labels ->> 'status') LIKE '5__'
    ), 0) AS server_errors,
    producer_errors + query_errors + server_errors AS total_errors
FROM current_values
