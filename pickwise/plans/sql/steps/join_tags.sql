SELECT *
FROM (SELECT player_id, string_agg(coalesce(role, ''), ', ' ORDER BY rank) AS roles FROM {{favorite_roles}} GROUP BY 1)
JOIN (SELECT player_id, string_agg(champion, ',' ORDER BY champion) AS pool FROM {{played_items}} GROUP BY 1)
    USING (player_id)
