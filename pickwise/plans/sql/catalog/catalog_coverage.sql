SELECT version, list_pos = (SELECT min(list_pos) FROM catalog_versions) AS is_latest,
    count(lane) AS total, count(*) FILTER (lane = 'Other') AS unassigned
FROM catalog_versions
LEFT JOIN {{catalogs}} USING (version)
GROUP BY version, list_pos
