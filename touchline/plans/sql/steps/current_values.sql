{{samples}},
current_values AS (
    SELECT * FROM samples
    WHERE ts > TIMESTAMPTZ '2025-05-31 19:55:00+00'
    QUALIFY row_number() OVER (PARTITION BY metric, label_text ORDER BY ts DESC) = 1
)
