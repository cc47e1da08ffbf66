SELECT player_id, champion, role, difficulty_fit FROM {{candidate_scores}}
