SELECT line_id, seat, player_id FROM {{dump_picks}}
