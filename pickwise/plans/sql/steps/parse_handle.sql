SELECT DISTINCT request_id, if(len(halves) = 2, halves[1], NULL) AS name,
    if(len(halves) = 2, halves[2], NULL) AS tag, coalesce(len(halves) = 2, false) AS is_valid
FROM (SELECT request_id, string_split(handle, '#') AS halves FROM lookups)
