SELECT request_id, name, tag, first_role, second_role, profile.* EXCLUDE (player_id), coalesce(rank, 0) AS rank,
    champion, win_rate, games, score, tags, shown.difficulty AS champion_difficulty, icon, splash
FROM {{resolve_handles}}
JOIN {{format_profile}} AS profile USING (player_id)
JOIN (
    SELECT player_id, min(role) FILTER (rank = 1) AS first_role, min(role) FILTER (rank = 2) AS second_role
    FROM {{favorite_roles}} GROUP BY player_id
) USING (player_id)
LEFT JOIN {{format_recommendations}} AS shown USING (player_id)
