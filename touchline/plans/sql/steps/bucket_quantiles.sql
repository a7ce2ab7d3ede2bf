-- From `buckets` (name, eval_at, le, observed): the quantiles 0.5, 0.95 and 0.99.
raised AS (
    SELECT name, eval_at, bound,
        max(max(observed)) OVER (PARTITION BY name, eval_at ORDER BY bound) AS reached
    FROM (SELECT *, try_cast(le AS DOUBLE) AS bound FROM buckets)
    WHERE isfinite(bound) OR le = '+Inf'
    GROUP BY name, eval_at, bound
),
steps AS (
    SELECT *, lag(bound, 1, 0) OVER rising AS low, lag(reached, 1, 0) OVER rising AS below,
        max(reached) FILTER (isinf(bound)) OVER whole AS total,
        max(bound) FILTER (isfinite(bound)) OVER whole AS top
    FROM raised
    WINDOW whole AS (PARTITION BY name, eval_at),
        rising AS (PARTITION BY name, eval_at ORDER BY bound)
),
quantiles AS (
    SELECT name, eval_at, level,
        CASE WHEN total <= 0 THEN NULL WHEN isinf(bound) THEN top
            ELSE low + (bound - low) * (level * total - below) / (reached - below)
        END AS value
    FROM (SELECT *, unnest([0.5, 0.95, 0.99]) AS level FROM steps)
    WHERE reached >= level * total * (1 - 1e-9)
    QUALIFY row_number() OVER (PARTITION BY name, eval_at, level ORDER BY bound) = 1
)
