SELECT method, endpoint, status_code, scrape_at, count(*) AS requests_total
FROM (
    SELECT method, endpoint, status_code, ts, unnest(generate_series(
        TIMESTAMPTZ '2025-05-31 19:00:15+00', TIMESTAMPTZ '2025-05-31 20:00:00+00',
        INTERVAL 15 SECOND
    )) AS scrape_at
    FROM api_events
)
WHERE ts <= scrape_at
GROUP BY ALL
