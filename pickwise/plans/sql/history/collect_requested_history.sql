SELECT *
FROM {{build_history}}
JOIN (SELECT player_id, count(*) AS requests FROM {{resolve_handles}} GROUP BY player_id) USING (player_id)
