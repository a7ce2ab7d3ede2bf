WITH wanted AS (SELECT 'message_size_bytes_bucket' AS metric, 60 AS span_seconds),
{{increases}},
buckets AS (
    SELECT eval_at, le, sum(increase) AS cumulative_increase,
        sum(increase) - lag(sum(increase), 1, 0) OVER (
            PARTITION BY eval_at ORDER BY le::DOUBLE, le
        ) AS own
    FROM (SELECT *, labels ->> 'le' AS le FROM increases)
    WHERE second(eval_at) = 0 AND (isfinite(try_cast(le AS DOUBLE)) OR le = '+Inf')
    GROUP BY eval_at, le
)
SELECT eval_at, le, cumulative_increase, if(own < 0.000001, 0, own) AS own_increase FROM buckets
