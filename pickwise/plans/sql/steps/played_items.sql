SELECT DISTINCT player_id, champion FROM {{build_history}}
