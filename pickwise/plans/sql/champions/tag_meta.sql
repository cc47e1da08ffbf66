SELECT tag, role, count(*) AS games, count(DISTINCT champion) AS champions,
    count(*) FILTER (win) / count(*) AS win_rate
FROM {{flatten_picks}}
JOIN (SELECT DISTINCT champion, unnest(tags) AS tag FROM {{champion_tags}}) USING (champion)
GROUP BY tag, role
