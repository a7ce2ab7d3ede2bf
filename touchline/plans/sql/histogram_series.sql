WITH seen AS (
    SELECT method, endpoint, ts, response_time_ms, unnest(generate_series(
        TIMESTAMPTZ '2025-05-31 19:01:00+00', TIMESTAMPTZ '2025-05-31 20:00:00+00',
        INTERVAL 1 MINUTE
    )) AS scrape_at
    FROM api_events
)
SELECT method, endpoint, scrape_at, le,
    count(*) FILTER (response_time_ms / 1000 <= le::DOUBLE) AS bucket_count,
    count(*) AS request_count, sum(response_time_ms) / 1000 AS sum_seconds
FROM (
    SELECT *, unnest(
        ['0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1', '2.5', '5', '10', '+Inf']
    ) AS le
    FROM seen WHERE ts <= scrape_at
)
GROUP BY ALL
