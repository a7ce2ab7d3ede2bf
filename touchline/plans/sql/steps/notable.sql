notable AS (
    SELECT * FROM match_events
    WHERE event_type IN (
        'goal', 'own_goal', 'shot_on_target', 'penalty', 'penalty_saved', 'yellow_card', 'red_card',
        'var_review', 'substitution', 'injury', 'kickoff', 'half_time', 'second_half', 'full_time'
    )
)
