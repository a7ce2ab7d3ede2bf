WITH {{current_values}}
SELECT label_text, coalesce(labels ->> 'cn', '') AS cn,
    (sample_value - epoch(TIMESTAMPTZ '2025-05-31 20:00:00+00')) / 86400 AS days_left,
    CASE WHEN days_left < 14 THEN 'red' WHEN days_left < 30 THEN 'yellow' ELSE 'green' END AS light
FROM current_values
WHERE metric = 'proxy_tls_certs_not_after'
