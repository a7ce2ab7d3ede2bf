-- `decoded` has the records of the topics 'events' and 'engagements'.
{{records}},
decoded AS (
    (
        WITH bodies AS (SELECT * FROM records WHERE topic = 'events'),
        {{match_messages}}
        SELECT topic, partition_id, record_offset, ts, record_value, match_id, sent_at, reason
        FROM match_messages
    )
    UNION ALL
    (
        WITH bodies AS (
            SELECT *,
                [
                    'eventId', 'relatedGameEventId', 'timestamp', 'matchId', 'userId', 'sessionId',
                    'engagementType', 'deviceType', 'engagementSubtype', 'platform', 'countryCode',
                    'content', 'gameMinute'
                ] AS paths
            FROM records WHERE topic = 'engagements'
        ),
        {{engagement_messages}}
        SELECT topic, partition_id, record_offset, ts, record_value, match_id, sent_at,
            CASE
                WHEN NOT readable THEN 'unreadable'
                WHEN event_id IS NULL THEN 'bad_event_id'
                WHEN match_id = '' THEN 'missing_match_id'
                WHEN user_id = '' THEN 'missing_user_id'
                WHEN game_minute NOT BETWEEN 0 AND 255 THEN 'out_of_range'
            END
        FROM engagement_messages
    )
)
