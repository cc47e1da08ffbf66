SELECT player_id, match_id, seat, null_field FROM {{checked_picks}} WHERE null_field IS NOT NULL
