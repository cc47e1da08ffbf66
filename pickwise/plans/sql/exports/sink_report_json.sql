SELECT request_id, name, tag, roles, coalesce(recommendations, 0) AS recommendations
FROM {{resolve_handles}}
JOIN (SELECT player_id, max(rank) AS roles FROM {{favorite_roles}} GROUP BY player_id) USING (player_id)
LEFT JOIN (SELECT player_id, max(rank) AS recommendations FROM {{recommend}} GROUP BY player_id) USING (player_id)
