SELECT match_id, seat, match_ts, gameMode AS game_mode,
    nullif(regexp_extract(gameVersion, '^[0-9]+\.[0-9]+'), '') AS patch, gameDuration AS duration,
    p.puuid AS player_id, p.gameName AS player_name, p.championName AS champion,
    nullif(p.teamPosition, '') AS role, p.individualPosition AS individual_role, p.teamId AS team,
    p.win, p.kills, p.deaths, p.assists, p.totalDamageDealtToChampions AS damage_dealt,
    p.totalDamageTaken AS damage_taken, p.goldEarned AS gold, p.visionScore AS vision
FROM {{participants}}
