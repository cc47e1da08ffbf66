SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, role NULLS LAST)::INT AS rank,
    role, count(*) AS games, count(*) / sum(count(*)) OVER (PARTITION BY player_id) AS share
FROM {{build_history}}
GROUP BY player_id, role
QUALIFY rank <= 2
