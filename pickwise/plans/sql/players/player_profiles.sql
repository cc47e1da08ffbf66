SELECT player_id, count(*) AS games, count(champions.champion) AS matched_games,
    avg(attack) AS attack, avg(defense) AS defense, avg(magic) AS magic, avg(difficulty) AS difficulty,
    avg(kills) AS kills, avg(assists) AS assists, avg(vision) AS vision
FROM {{build_history}}
LEFT JOIN champions USING (champion)
GROUP BY player_id
