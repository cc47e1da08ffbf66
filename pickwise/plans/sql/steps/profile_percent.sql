SELECT player_id,
    least(100, greatest(0, coalesce(attack, 0) / 10 * 100)) AS attack_pct,
    least(100, greatest(0, coalesce(defense, 0) / 10 * 100)) AS defense_pct,
    least(100, greatest(0, coalesce(magic, 0) / 10 * 100)) AS magic_pct
FROM {{format_profile}}
