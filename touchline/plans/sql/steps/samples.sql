samples AS (
    SELECT metric, labels::JSON AS labels, ts, epoch_us(ts) AS us, sample_value,
        coalesce(array_to_string(list_transform(
            list_sort(json_keys(labels)), lambda name: name || '=' || (labels ->> name)
        ), ','), '') AS label_text
    FROM metric_samples
    WHERE isfinite(sample_value) AND ts <= TIMESTAMPTZ '2025-05-31 20:00:00+00'
)
