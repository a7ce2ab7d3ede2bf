WITH {{minutes}},
history AS (
    SELECT m.match_id, m.game_minute, m.engagements, sum(earlier.engagements) AS five_minutes
    FROM minutes m
    JOIN minutes earlier
        ON earlier.match_id = m.match_id AND m.game_minute - earlier.game_minute BETWEEN 1 AND 5
    GROUP BY ALL
),
causes AS (
    SELECT *, list_position(
        ['goal', 'own_goal', 'red_card', 'penalty', 'var_review', 'shot_on_target', 'yellow_card'],
        event_type
    ) AS place
    FROM match_events
)
SELECT match_id, game_minute, engagements, five_minutes / 5 AS baseline,
    engagements / baseline AS spike_ratio,
    (
        SELECT arg_min(event_type, place) FROM causes c
        WHERE c.match_id = h.match_id AND h.game_minute - c.game_minute IN (0, 1)
    ) AS cause
FROM history h
WHERE game_minute >= 5 AND engagements * 5 >= five_minutes * 3
