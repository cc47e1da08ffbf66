SELECT (row_number() OVER (ORDER BY first_position) - 1)::INT AS position, id, name, splash, icon
FROM {{assets}}
