WITH {{current_values}}
SELECT metric, label_text, ts AS sampled_at, sample_value,
    CASE WHEN metric IN ('up', 'proxy_server_up')
        THEN CASE sample_value WHEN 1 THEN 'UP' WHEN 0 THEN 'DOWN' END
    END AS health
FROM current_values
