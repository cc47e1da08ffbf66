SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY score DESC, champion, role)::INT AS rank,
    champion, role, win_rate, games, score
FROM {{candidate_scores}}
WHERE score IS NOT NULL
QUALIFY rank <= 3
