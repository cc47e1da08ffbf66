SELECT player_id, match_id, recency,
    CASE
        WHEN seated IS NULL THEN 'no_document'
        WHEN coalesce(len(info.participants), 0) = 0 THEN 'no_participants'
        WHEN seat IS NULL THEN 'player_absent'
        WHEN null_field IS NOT NULL THEN 'null_field'
    END AS reason,
    null_field AS field
FROM {{recent_matches}}
LEFT JOIN {{checked_picks}} USING (player_id, match_id)
LEFT JOIN {{documents}} USING (match_id)
WHERE reason IS NOT NULL
