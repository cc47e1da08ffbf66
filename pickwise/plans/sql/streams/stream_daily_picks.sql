SELECT match_ts::DATE AS day, champion, count(*) AS games, count(*) FILTER (win) AS wins
FROM {{flatten_picks}}
WHERE match_ts IS NOT NULL AND champion IS NOT NULL
GROUP BY ALL
