-- The pinned version's assets, with the place where each id first appears.
SELECT min(position) AS first_position, id, arg_max_null(name, position) AS name,
    'https://assets.example/cdn/img/champion/splash/' || id || '_0.jpg' AS splash,
    'https://assets.example/cdn/15.10.1/img/champion/' || id || '.png' AS icon
FROM {{catalog_entries}}
WHERE version = '15.10.1' AND id IS NOT NULL
GROUP BY id
