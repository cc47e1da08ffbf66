SELECT player_id, champion, role, score FROM {{candidate_scores}}
