WITH posted(topic, kind, ts) AS (
    (
        WITH {{posted_events}}
        SELECT 'events', event_type, received_at FROM match_messages WHERE refusal IS NULL
    )
    UNION ALL
    (
        WITH {{posted_engagements}}
        SELECT 'engagements', engagement_type, received_at FROM elements WHERE refusal IS NULL
    )
),
items(metric, label_value, ts) AS (
    SELECT topic || '_ingested_total', kind, ts FROM posted
    UNION ALL SELECT 'messages_produced_total', topic, ts FROM posted
    UNION ALL SELECT 'retry_events_total', '', ts FROM topic_records WHERE topic = 'retry'
    UNION ALL SELECT 'dead_letter_events_total', '', ts FROM topic_records WHERE topic = 'dead'
    UNION ALL SELECT 'dead_letter_events_total', '', NULL
)
SELECT metric, label_value, scrape_at, count(*) FILTER (ts <= scrape_at) AS total
FROM (
    SELECT *, unnest(generate_series(
        TIMESTAMPTZ '2025-05-31 19:00:15+00', TIMESTAMPTZ '2025-05-31 20:00:00+00',
        INTERVAL 15 SECOND
    )) AS scrape_at
    FROM items
)
GROUP BY ALL
HAVING total > 0 OR metric = 'dead_letter_events_total'
