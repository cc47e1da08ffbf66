WITH names AS (SELECT id, arg_max_null(name, position) AS name FROM {{select_catalog_version}} GROUP BY id)
SELECT match_id, seat, picks.champion, coalesce(lane, 'Other') AS lane
FROM {{flatten_picks}} AS picks
LEFT JOIN names ON id = picks.champion
LEFT JOIN {{lanes}} AS lanes ON lanes.champion = coalesce(name, picks.champion)
