SELECT player_id,
    printf('%.2f', attack)::DOUBLE AS attack, printf('%.2f', defense)::DOUBLE AS defense,
    printf('%.2f', magic)::DOUBLE AS magic, printf('%.2f', difficulty)::DOUBLE AS difficulty,
    printf('%.1f', kills)::DOUBLE AS kills, printf('%.1f', assists)::DOUBLE AS assists,
    printf('%.1f', vision)::DOUBLE AS vision
FROM {{player_profiles}}
