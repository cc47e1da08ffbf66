-- Each player's distinct listed matches, numbered from the newest.
SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY match_ts DESC, match_id DESC)::INT AS recency
FROM (SELECT DISTINCT player_id, match_id, match_ts FROM match_index)
