SELECT player_id, name, tag, seen_at, min(seen_at) OVER (PARTITION BY player_id) AS first_seen
FROM accounts
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY seen_at DESC, name NULLS LAST, tag NULLS LAST) = 1
    AND (name IS NOT NULL OR tag IS NOT NULL)
