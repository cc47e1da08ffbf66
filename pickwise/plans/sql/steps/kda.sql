SELECT match_id, seat,
    printf('%.2f', (kills::DOUBLE + assists) / CASE WHEN deaths < 1 THEN 1 ELSE deaths END)::DOUBLE AS kda
FROM {{flatten_picks}}
