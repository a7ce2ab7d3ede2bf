WITH {{posted_events}},
plays AS (
    SELECT match_id, event_type, date_trunc('millisecond', sent_at) AS ts
    FROM match_messages WHERE refusal IS NULL AND reason IS NULL
),
{{match_totals}}
SELECT * FROM totals JOIN peaks USING (match_id)
