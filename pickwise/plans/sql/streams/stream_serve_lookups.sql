SELECT request_id, player_id,
    CASE
        WHEN status <> 'ok' THEN status
        WHEN player_id NOT IN (SELECT player_id FROM {{build_history}}) THEN 'no_history'
        WHEN best IS NULL THEN 'no_candidates'
        ELSE 'ok'
    END AS status,
    best[1] AS first_champion, best[2] AS second_champion, best[3] AS third_champion
FROM {{resolve_handles}}
LEFT JOIN (SELECT player_id, list(champion ORDER BY rank) AS best FROM {{recommend}} GROUP BY player_id)
    USING (player_id)
