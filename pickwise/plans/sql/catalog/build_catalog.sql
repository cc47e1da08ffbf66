SELECT * EXCLUDE (version)
FROM {{catalogs}}
WHERE version = (SELECT arg_min(version, list_pos) FROM catalog_versions)
