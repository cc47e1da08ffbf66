WITH kept AS (
    SELECT player_id, recency <= 50 AS is_recent, champion, role,
        count(*) OVER (PARTITION BY player_id, recency <= 50, role) AS role_games
    FROM {{numbered_matches}} JOIN {{checked_picks}} USING (player_id, match_id)
    WHERE recency <= 100 AND null_field IS NULL
), sides AS (
    SELECT player_id, is_recent, count(*)::INT AS games, list(DISTINCT champion) AS pool,
        first(role ORDER BY role_games DESC, role NULLS LAST) AS main_role,
        avg(attack) AS attack, avg(defense) AS defense, avg(magic) AS magic, avg(difficulty) AS difficulty
    FROM kept LEFT JOIN champions USING (champion)
    GROUP BY player_id, is_recent
)
SELECT player_id, new.games AS recent_games, old.games AS earlier_games,
    new.main_role AS recent_role, old.main_role AS earlier_role,
    (len(new.pool) - len(list_intersect(new.pool, old.pool)))::INT AS new_champions,
    sqrt((new.attack - old.attack) ^ 2 + (new.defense - old.defense) ^ 2 + (new.magic - old.magic) ^ 2
        + (new.difficulty - old.difficulty) ^ 2) AS drift
FROM sides AS new JOIN sides AS old USING (player_id)
WHERE new.is_recent AND NOT old.is_recent
