WITH patches AS (
    SELECT nullif(regexp_extract(version, '^[0-9]+\.[0-9]+'), '') AS patch, arg_min(version, list_pos) AS version
    FROM catalog_versions GROUP BY patch
), features AS (
    SELECT *, entry_key AS champion FROM patches JOIN {{catalog_entries}} USING (version)
)
SELECT player_id, count(*) AS games, count(entry_key) AS matched_games,
    avg(attack) AS attack, avg(defense) AS defense, avg(magic) AS magic, avg(difficulty) AS difficulty
FROM {{build_history}}
JOIN (SELECT DISTINCT match_id, patch FROM {{flatten_picks}}) USING (match_id)
LEFT JOIN features USING (patch, champion)
GROUP BY player_id
