SELECT player_id, champion, role, win_rate, offer.games,
    sqrt((champion_attack - attack) ^ 2 + (champion_defense - defense) ^ 2 + (champion_magic - magic) ^ 2
        + (champion_difficulty - difficulty) ^ 2) AS distance,
    1 / (1 + distance) AS similarity,
    ln(1 + offer.games) AS popularity,
    (10 - abs(champion_difficulty - difficulty)) / 10 AS difficulty_fit,
    0.4 * similarity + 0.4 * win_rate + 0.1 * popularity + 0.1 * difficulty_fit AS score
FROM (SELECT player_id, role FROM {{favorite_roles}})
JOIN {{join_candidates_catalog}} AS offer USING (role)
JOIN {{player_profiles}} USING (player_id)
ANTI JOIN {{played_items}} USING (player_id, champion)
