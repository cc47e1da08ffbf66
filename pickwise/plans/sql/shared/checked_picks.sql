-- Each player's first pick of each match as a history row, with the first required field that is null.
SELECT p.puuid AS player_id, match_id, match_ts, p.gameName AS player_name, p.championName AS champion,
    nullif(p.teamPosition, '') AS role, p.win::INT AS win, p.kills, p.deaths, p.assists,
    printf('%.2f', (p.kills::DOUBLE + p.assists) / greatest(p.deaths, 1))::DOUBLE AS kda,
    p.totalDamageDealtToChampions AS damage_dealt, p.totalDamageTaken AS damage_taken,
    p.goldEarned AS gold, p.visionScore AS vision, seat,
    CASE
        WHEN p.gameName IS NULL THEN 'gameName'
        WHEN p.championName IS NULL THEN 'championName'
        WHEN p.teamPosition IS NULL THEN 'teamPosition'
        WHEN p.win IS NULL THEN 'win'
        WHEN p.kills IS NULL THEN 'kills'
        WHEN p.deaths IS NULL THEN 'deaths'
        WHEN p.assists IS NULL THEN 'assists'
        WHEN p.totalDamageDealtToChampions IS NULL THEN 'totalDamageDealtToChampions'
        WHEN p.totalDamageTaken IS NULL THEN 'totalDamageTaken'
        WHEN p.goldEarned IS NULL THEN 'goldEarned'
        WHEN p.visionScore IS NULL THEN 'visionScore'
    END AS null_field
FROM {{participants}}
WHERE p.puuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.puuid, match_id ORDER BY seat) = 1
