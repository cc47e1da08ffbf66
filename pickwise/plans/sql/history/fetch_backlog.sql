SELECT match_id,
    CASE WHEN seated IS NULL THEN 'missing' WHEN info IS NULL THEN 'failed' ELSE 'empty' END AS state,
    max(listed.match_ts) AS match_ts, count(*) AS players, count(*) FILTER (recency <= 50) AS waiting_players
FROM {{numbered_matches}} AS listed
LEFT JOIN {{documents}} USING (match_id)
WHERE coalesce(len(seated), 0) = 0
GROUP BY match_id, state
