WITH meta AS (SELECT * FROM {{meta_by_patch}} WHERE patch IS NOT NULL),
steps AS (
    SELECT patch, lag(patch) OVER (ORDER BY string_split(patch, '.')::HUGEINT[], patch) AS previous_patch
    FROM (SELECT DISTINCT patch FROM meta)
), compared AS (
    SELECT new.patch, new.champion, new.role, previous_patch, new.games, old.games AS previous_games,
        new.win_rate - old.win_rate AS win_rate_change, new.pick_share / old.pick_share AS pick_share_ratio,
        round(new.win_rate * new.games + old.win_rate * old.games) / (new.games + old.games) AS pooled
    FROM meta AS new
    JOIN steps USING (patch)
    JOIN meta AS old ON old.patch = previous_patch AND old.champion = new.champion AND old.role = new.role
)
SELECT * EXCLUDE (pooled),
    CASE WHEN pooled NOT IN (0, 1)
        THEN win_rate_change / sqrt(pooled * (1 - pooled) * (1 / games + 1 / previous_games)) END AS z
FROM compared
