SELECT player_id, role AS main_role, count(*) OVER (PARTITION BY role) AS peers,
    percent_rank() OVER (PARTITION BY role ORDER BY kills) AS kills_pct,
    percent_rank() OVER (PARTITION BY role ORDER BY assists) AS assists_pct,
    percent_rank() OVER (PARTITION BY role ORDER BY vision) AS vision_pct
FROM {{player_profiles}}
JOIN {{favorite_roles}} USING (player_id)
WHERE rank = 1
