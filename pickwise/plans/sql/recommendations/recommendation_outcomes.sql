WITH pools AS (SELECT DISTINCT player_id, champion, 'familiar' AS kind FROM {{early_history}}),
offered AS (
    SELECT DISTINCT player_id, champion, 'recommended' AS kind FROM {{early_candidates}}
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY score DESC, champion, role) <= 3
)
SELECT coalesce(pools.kind, offered.kind, 'other_new') AS kind, count(DISTINCT player_id) AS players,
    count(*) AS games, count(*) FILTER (win) / count(*) AS win_rate
FROM {{flatten_picks}}
LEFT JOIN pools USING (player_id, champion)
LEFT JOIN offered USING (player_id, champion)
WHERE match_ts >= TIMESTAMP '2025-06-01' AND champion IS NOT NULL AND player_id IN (SELECT player_id FROM pools)
GROUP BY 1
