SELECT player_id, match_id, champion, attack, defense, magic, difficulty
FROM {{build_history}} LEFT JOIN champions USING (champion)
