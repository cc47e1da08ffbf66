SELECT grouping(game_mode, role, champion)::INT AS rolled, game_mode, role, champion, count(*) AS games,
    count(DISTINCT player_id) AS players, count(*) FILTER (win) / count(*) AS win_rate
FROM {{flatten_picks}}
WHERE champion IS NOT NULL
GROUP BY CUBE (game_mode, role, champion)
HAVING count(*) > 0
