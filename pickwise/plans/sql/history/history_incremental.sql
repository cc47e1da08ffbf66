SELECT player_id, match_id, min(side) AS change, match_ts, champion, role
FROM (SELECT *, 'added' AS side FROM {{build_history}} UNION ALL SELECT *, 'evicted' FROM {{early_history}})
GROUP BY player_id, match_id, match_ts, champion, role
HAVING count(*) = 1
