WITH counts AS (
    SELECT champion, role, count(*) AS games, count(*) FILTER (win) AS wins
    FROM {{dump_picks}}
    WHERE champion IS NOT NULL
    GROUP BY champion, role
), pooled AS (
    SELECT *, sum(wins) OVER (PARTITION BY role) / sum(games) OVER (PARTITION BY role) AS p FROM counts
), spreads AS (
    SELECT role AS of_role,
        (sum(games * (wins / games - p) ** 2) - (count(*) - 1) * p * (1 - p))
            / nullif(sum(games) - sum(games::DOUBLE * games) / sum(games), 0) AS variance
    FROM pooled
    GROUP BY role, p
)
SELECT champion, role, games, wins / games AS win_rate,
    CASE WHEN variance > 0 THEN variance / (variance + p * (1 - p) / games) ELSE 0 END AS trust,
    p + trust * (win_rate - p) AS smoothed_win_rate
FROM pooled JOIN spreads ON role IS NOT DISTINCT FROM of_role
