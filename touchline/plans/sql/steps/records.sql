records AS (
    SELECT *, {{strict_json}} AS body
    FROM (SELECT *, try(decode(record_value)) AS text FROM topic_records)
)
