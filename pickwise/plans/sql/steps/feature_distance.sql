SELECT player_id, champion, role, distance FROM {{candidate_scores}}
