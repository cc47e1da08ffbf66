-- Histories as they stood at the cutoff.
WITH match_index AS (SELECT * FROM main.match_index WHERE match_ts < TIMESTAMP '2025-06-01')
SELECT * FROM {{build_history}}
