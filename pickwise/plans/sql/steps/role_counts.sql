SELECT player_id, role, count(*) AS games FROM {{build_history}} GROUP BY player_id, role
