SELECT name || '#' || tag AS handle, first(player_id ORDER BY seen_at DESC, player_id) AS player_id
FROM accounts
WHERE len(string_split(handle, '#')) = 2
GROUP BY handle
