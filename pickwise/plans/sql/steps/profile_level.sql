SELECT player_id,
    CASE WHEN attack < 4 THEN 'low' WHEN attack < 7 THEN 'medium' WHEN attack >= 7 THEN 'high' END AS attack_level,
    CASE WHEN defense < 4 THEN 'low' WHEN defense < 7 THEN 'medium' WHEN defense >= 7 THEN 'high' END
        AS defense_level,
    CASE WHEN magic < 4 THEN 'low' WHEN magic < 7 THEN 'medium' WHEN magic >= 7 THEN 'high' END AS magic_level
FROM {{format_profile}}
