SELECT player_id, rank, champion, printf('%.3f', win_rate)::DOUBLE AS win_rate, games,
    printf('%.4f', score)::DOUBLE AS score, tags, difficulty, icon, splash
FROM {{recommend}} JOIN champions USING (champion) LEFT JOIN {{asset_alias_index}} ON alias = champion
