last_hour AS (SELECT * FROM api_events WHERE ts > TIMESTAMPTZ '2025-05-31 19:00:00+00')
