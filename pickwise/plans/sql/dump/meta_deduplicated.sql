SELECT champion, role,
    count(*) FILTER (is_kept AND win) / count(*) FILTER (is_kept) AS win_rate,
    count(*) FILTER (is_kept) AS games, count(*) AS raw_games
FROM (SELECT *, line_id IN (SELECT line_id FROM {{latest_copies}}) AS is_kept FROM {{dump_picks}})
WHERE champion IS NOT NULL
GROUP BY champion, role
HAVING games > 100
