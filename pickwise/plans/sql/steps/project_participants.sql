SELECT line_id, seat, role, champion, win, kills, deaths, assists FROM {{dump_picks}}
