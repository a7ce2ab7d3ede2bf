WITH {{hourly_requests}}
SELECT * FROM hourly
