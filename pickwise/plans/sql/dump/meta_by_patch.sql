SELECT patch, champion, role, count(*) AS games, count(*) FILTER (win) / count(*) AS win_rate,
    count(*) / sum(count(*)) OVER (PARTITION BY patch, role) AS pick_share, count(*) > 100 AS supported
FROM {{dump_picks}}
WHERE champion IS NOT NULL
GROUP BY patch, champion, role
