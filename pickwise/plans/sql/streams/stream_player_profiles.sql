SELECT player_id, count(*) AS games, first(role ORDER BY role_games DESC, role NULLS LAST) AS main_role,
    avg(attack) AS attack, avg(defense) AS defense, avg(magic) AS magic, avg(difficulty) AS difficulty,
    avg(kills) AS kills, avg(assists) AS assists, avg(vision) AS vision
FROM (SELECT *, count(*) OVER (PARTITION BY player_id, role) AS role_games FROM {{history_from_matches}})
LEFT JOIN champions USING (champion)
GROUP BY player_id
