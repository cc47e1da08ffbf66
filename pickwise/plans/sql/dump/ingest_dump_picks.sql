SELECT line_id, seat, match_id, match_ts, player_id, champion, role, win, kills, deaths, assists
FROM {{dump_picks}}
