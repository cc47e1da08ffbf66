WITH mains AS (
    SELECT player_id, champion, role FROM {{build_history}}
    WHERE role IS NOT NULL
    GROUP BY player_id, champion, role
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, champion, role) = 1
), threats AS (
    SELECT *, games::DOUBLE AS n, (games - wins) / games AS p, 1.96::DOUBLE AS z,
        (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS threat
    FROM {{lane_matchups}}
    WHERE 2 * wins < games
)
SELECT player_id, champion, role,
    row_number() OVER (PARTITION BY player_id ORDER BY threat DESC, opponent)::INT AS rank,
    opponent AS ban, games AS duels, threat
FROM mains JOIN threats USING (champion, role)
QUALIFY rank <= 3
