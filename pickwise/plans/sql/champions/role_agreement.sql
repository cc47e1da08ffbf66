SELECT game_mode, role, individual_role, count(*) AS picks,
    count(*) / sum(count(*)) OVER (PARTITION BY game_mode, role) AS share,
    coalesce(role = individual_role, false) AS agrees
FROM {{flatten_picks}}
GROUP BY game_mode, role, individual_role
