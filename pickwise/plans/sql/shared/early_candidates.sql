-- Scored candidates as they stood at the cutoff.
WITH match_index AS (SELECT * FROM main.match_index WHERE match_ts < TIMESTAMP '2025-06-01'),
    match_lines AS (SELECT * FROM main.match_lines WHERE landed_at < TIMESTAMP '2025-06-01')
SELECT * FROM {{candidate_scores}} WHERE score IS NOT NULL
