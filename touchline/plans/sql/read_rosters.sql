WITH {{players}}
SELECT file_id, row_no, match_id, team_id, team_name, player_id, player_name, player_position,
    number::INTEGER AS shirt_number
FROM players
