SELECT alias, id, name, splash, icon
FROM (SELECT *, unnest([id, nullif(name, '')]) AS alias FROM {{assets}})
WHERE alias IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY alias ORDER BY first_position DESC) = 1
