SELECT player_id, champion, count(*) AS games, sum(win)::BIGINT AS wins,
    count(*) / sum(count(*)) OVER (PARTITION BY player_id) AS share, max(match_ts) AS last_played,
    champion IN (SELECT champion FROM champions) AS in_catalog
FROM {{build_history}}
GROUP BY player_id, champion
