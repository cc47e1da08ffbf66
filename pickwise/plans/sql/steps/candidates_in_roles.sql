SELECT player_id, champion, role, rank AS role_rank FROM {{favorite_roles}} JOIN {{build_meta}} USING (role)
