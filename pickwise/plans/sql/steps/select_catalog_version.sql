SELECT version, position, entry_key, id, name FROM {{catalog_entries}}
WHERE version = (SELECT arg_min(version, list_pos) FROM catalog_versions)
