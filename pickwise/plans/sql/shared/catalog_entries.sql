-- Every entry of every catalog document that is valid JSON with a data object.
SELECT version, (place - 1)::INT AS position, entry_key, entry ->> 'id' AS id, entry ->> 'name' AS name,
    CASE WHEN json_type(entry, 'tags') = 'ARRAY' THEN entry ->> '$.tags[*]' END AS tags,
    TRY_CAST(entry ->> '$.info.attack' AS INT) AS attack,
    TRY_CAST(entry ->> '$.info.defense' AS INT) AS defense,
    TRY_CAST(entry ->> '$.info.magic' AS INT) AS magic,
    TRY_CAST(entry ->> '$.info.difficulty' AS INT) AS difficulty
FROM (
    SELECT version, unnest(json_keys(data)) AS entry_key, unnest(json_extract(data, '$.*')) AS entry,
        generate_subscripts(json_keys(data), 1) AS place
    FROM (SELECT version, TRY_CAST(doc AS JSON) -> 'data' AS data FROM catalog_docs)
    WHERE json_type(data) = 'OBJECT'
)
