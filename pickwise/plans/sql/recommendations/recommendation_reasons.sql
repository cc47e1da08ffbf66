SELECT player_id, rank, best.champion, role, pool.champion AS familiar_champion, pool.games AS familiar_games,
    sqrt((new.attack - old.attack) ** 2 + (new.defense - old.defense) ** 2 + (new.magic - old.magic) ** 2
        + (new.difficulty - old.difficulty) ** 2) AS distance
FROM {{recommend}} AS best
JOIN {{champion_pools}} AS pool USING (player_id)
JOIN champions AS new ON new.champion = best.champion
LEFT JOIN champions AS old ON old.champion = pool.champion
QUALIFY row_number() OVER (
    PARTITION BY player_id, rank ORDER BY distance NULLS LAST, pool.games DESC, pool.champion
) = 1
