WITH {{newest_sessions}}
SELECT * FROM sessions
