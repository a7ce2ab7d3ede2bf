WITH plays AS (SELECT * FROM match_events),
{{match_totals}}
SELECT * FROM totals
