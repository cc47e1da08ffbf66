SELECT *
FROM (
    SELECT player_id, string_agg(coalesce(role, ''), ', ' ORDER BY rank) AS role_badge
    FROM {{favorite_roles}} GROUP BY player_id
)
JOIN {{profile_level}} USING (player_id)
JOIN {{profile_percent}} USING (player_id)
JOIN {{dominant_stat}} USING (player_id)
