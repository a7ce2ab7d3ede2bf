WITH {{decoded_topics}}
SELECT topic, match_id, count(*) AS record_count,
    count(*) FILTER (late < 0) AS early,
    count(*) FILTER (late >= 0 AND late < 1000) AS under_1s,
    count(*) FILTER (late >= 1000 AND late < 120000) AS under_2m,
    count(*) FILTER (late >= 120000) AS later,
    quantile_cont(late, 0.99) AS p99_ms, max(late) AS max_ms
FROM (SELECT *, epoch_us(ts) // 1000 - epoch_us(sent_at) // 1000 AS late FROM decoded)
WHERE reason IS NULL AND sent_at IS NOT NULL
GROUP BY ALL
