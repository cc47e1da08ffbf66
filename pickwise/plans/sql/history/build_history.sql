SELECT pick.* EXCLUDE (seat, null_field) REPLACE (recent.match_ts AS match_ts)
FROM {{checked_picks}} AS pick
JOIN {{recent_matches}} AS recent USING (player_id, match_id)
WHERE null_field IS NULL
