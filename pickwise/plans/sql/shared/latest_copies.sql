-- The accepted line of each match that landed last.
SELECT *, count(*) OVER same_match AS copies, min(landed_at) OVER same_match AS first_landed
FROM {{parsed_lines}}
WHERE reason IS NULL
WINDOW same_match AS (PARTITION BY match_id)
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY landed_at DESC, line_id DESC) = 1
