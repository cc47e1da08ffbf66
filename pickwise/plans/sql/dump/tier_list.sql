WITH bounds AS (
    SELECT role, champion, games, win_rate, games::DOUBLE AS n, win_rate AS p, 1.96::DOUBLE AS z,
        if(p = 0, 0, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n))
            AS lower_bound
    FROM {{build_meta}}
    WHERE role IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')
)
SELECT role, champion, row_number() OVER (PARTITION BY role ORDER BY lower_bound DESC, champion)::INT AS rank,
    games, win_rate, lower_bound
FROM bounds
