-- Who picked which champion from the cutoff on.
SELECT DISTINCT player_id, champion
FROM {{flatten_picks}}
WHERE match_ts >= TIMESTAMP '2025-06-01' AND player_id IS NOT NULL AND champion IS NOT NULL
