WITH best_roles AS (
    SELECT * FROM {{candidate_scores}}
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, champion ORDER BY score DESC, role) = 1
)
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY score DESC, champion)::INT AS rank,
    champion, role, win_rate, games, score
FROM best_roles
QUALIFY rank <= 3
