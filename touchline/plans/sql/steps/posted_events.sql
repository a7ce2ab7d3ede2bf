bodies AS (
    SELECT request_id, received_at, {{strict_json}} AS body
    FROM (SELECT * RENAME (body AS text) FROM match_requests)
),
{{match_messages}}
