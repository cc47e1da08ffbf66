SELECT batch_month, champion, role, count(*) AS games, count(*) FILTER (win) AS wins, wins / games AS win_rate
FROM (SELECT DISTINCT date_trunc('month', landed_at)::DATE AS batch_month FROM match_lines)
JOIN {{dump_picks}} ON date_trunc('month', landed_at) <= batch_month
WHERE champion IS NOT NULL
GROUP BY batch_month, champion, role
HAVING games > 100
