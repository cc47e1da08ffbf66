SELECT player_id, match_id, recency, seat, champion
FROM {{recent_matches}} LEFT JOIN {{checked_picks}} USING (player_id, match_id)
