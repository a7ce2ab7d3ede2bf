type_ranks AS (
    SELECT match_id, event_type, count(*) AS event_count,
        (row_number() OVER (PARTITION BY match_id ORDER BY count(*) DESC, event_type))::INTEGER
            AS type_rank
    FROM match_events
    GROUP BY match_id, event_type
)
