-- For each metric and span in `wanted`: every series' increase at each multiple of 15 seconds.
{{samples}},
windows AS (
    SELECT *, lag(sample_value) OVER (
        PARTITION BY metric, label_text, span_seconds, eval_us ORDER BY us
    ) AS previous
    FROM (
        SELECT *, unnest(range(
            (us + 14999999) // 15000000 * 15000000, us + span_seconds * 1000000::BIGINT, 15000000
        )) AS eval_us
        FROM samples JOIN wanted USING (metric)
    )
    WHERE eval_us <= epoch_us(TIMESTAMPTZ '2025-05-31 20:00:00+00')
),
growths AS (
    SELECT metric, label_text, span_seconds, eval_us, any_value(labels) AS labels,
        sum(if(sample_value < previous, sample_value, sample_value - previous)) AS growth,
        arg_min(sample_value, us) AS start_value,
        max(us) - min(us) AS sampled,
        (max(us) - min(us)) / (count(*) - 1) AS gap,
        min(us) - (eval_us - span_seconds * 1000000::BIGINT) AS head,
        eval_us - max(us) AS tail
    FROM windows
    GROUP BY metric, label_text, span_seconds, eval_us
    HAVING count(*) >= 2
),
increases AS (
    SELECT metric, labels, span_seconds, to_timestamp(eval_us // 1000000) AS eval_at,
        growth / sampled * (
            sampled + if(tail * 10 >= gap * 11, gap / 2, tail) + least(
                if(head * 10 >= gap * 11, gap / 2, head),
                if(growth > 0 AND start_value >= 0, sampled * start_value / growth, NULL)
            )
        ) AS increase,
        increase / span_seconds AS rate
    FROM growths
)
