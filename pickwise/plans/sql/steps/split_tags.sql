SELECT match_id, seat, (generate_subscripts(tags, 1) - 1)::INT AS position, unnest(tags) AS tag
FROM {{flatten_picks}} JOIN {{champion_tags}} USING (champion)
