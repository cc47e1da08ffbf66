SELECT champion, role, count(*) FILTER (win) / count(*) AS win_rate, count(*) AS games
FROM {{dump_picks}}
WHERE champion IS NOT NULL
GROUP BY champion, role
