SELECT player_id,
    CASE greatest(attack, defense, magic)
        WHEN attack THEN 'attack' WHEN defense THEN 'defense' WHEN magic THEN 'magic' END AS dominant_stat
FROM {{format_profile}}
