SELECT main_role, dominant_stat, attack_level, defense_level, magic_level, count(DISTINCT player_id) AS players,
    count(DISTINCT player_id) / sum(count(DISTINCT player_id)) OVER () AS share, avg(win) AS win_rate
FROM {{build_history}}
JOIN (SELECT player_id, role AS main_role FROM {{favorite_roles}} WHERE rank = 1) USING (player_id)
JOIN {{profile_level}} USING (player_id)
JOIN {{dominant_stat}} USING (player_id)
GROUP BY main_role, dominant_stat, attack_level, defense_level, magic_level
