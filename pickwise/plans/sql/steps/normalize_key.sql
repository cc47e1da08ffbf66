SELECT match_id, seat, champion, regexp_replace(lower(champion), '[^a-z0]', '', 'g') AS name_key
FROM {{flatten_picks}}
