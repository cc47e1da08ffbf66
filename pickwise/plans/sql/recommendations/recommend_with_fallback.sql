WITH players AS (SELECT player_id FROM {{upsert_accounts}} UNION SELECT player_id FROM {{build_history}}),
personal AS (SELECT * FROM {{recommend_distinct_champions}} JOIN players USING (player_id)),
tiers AS (
    SELECT * FROM {{tier_list}}
    QUALIFY row_number() OVER (PARTITION BY champion ORDER BY lower_bound DESC, role) = 1
), offers AS (
    SELECT player_id, champion, role, 'personal' AS source, score FROM personal
    UNION ALL
    SELECT player_id, champion, role, 'tier_list', lower_bound
    FROM (SELECT * FROM players, tiers)
    ANTI JOIN personal USING (player_id, champion)
    ANTI JOIN {{played_items}} USING (player_id, champion)
)
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY source, score DESC, champion)::INT AS rank,
    champion, role, source
FROM offers
QUALIFY rank <= 3
