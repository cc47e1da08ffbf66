WITH steps AS (
    SELECT version, lag(version) OVER (ORDER BY list_pos DESC) AS previous_version
    FROM catalog_versions JOIN catalog_docs USING (version)
    WHERE json_type(TRY_CAST(doc AS JSON), 'data') = 'OBJECT'
    QUALIFY previous_version IS NOT NULL
), entries AS (SELECT * FROM {{catalog_entries}}),
new AS (SELECT * FROM steps JOIN entries USING (version)),
old AS (
    SELECT steps.*, entries.* EXCLUDE (version) FROM steps JOIN entries ON entries.version = previous_version
)
SELECT version, entry_key, previous_version,
    CASE WHEN old.position IS NULL THEN 'added' WHEN new.position IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    CASE WHEN change = 'changed' THEN concat_ws(',',
        CASE WHEN old.name IS DISTINCT FROM new.name THEN 'name' END,
        CASE WHEN old.tags IS DISTINCT FROM new.tags THEN 'tags' END,
        CASE WHEN old.attack IS DISTINCT FROM new.attack THEN 'attack' END,
        CASE WHEN old.defense IS DISTINCT FROM new.defense THEN 'defense' END,
        CASE WHEN old.magic IS DISTINCT FROM new.magic THEN 'magic' END,
        CASE WHEN old.difficulty IS DISTINCT FROM new.difficulty THEN 'difficulty' END) END AS fields
FROM new FULL JOIN old USING (version, previous_version, entry_key)
WHERE fields IS DISTINCT FROM ''
