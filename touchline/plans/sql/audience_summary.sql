WITH {{audiences}}
SELECT match_id, total_engagements, peak_viewers,
    total_engagements / peak_viewers AS engagements_per_viewer, peak_game_minute, peak_engagements
FROM audiences
