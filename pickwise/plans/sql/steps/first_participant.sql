SELECT player_id, match_id, seat, champion FROM {{checked_picks}}
