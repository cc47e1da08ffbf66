SELECT player_id, champion, role, similarity FROM {{candidate_scores}}
