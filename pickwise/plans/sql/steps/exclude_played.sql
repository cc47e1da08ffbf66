SELECT player_id, champion, role FROM {{candidate_scores}}
