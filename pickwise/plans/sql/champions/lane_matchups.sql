WITH contested AS (
    SELECT * FROM {{flatten_picks}} QUALIFY count(*) OVER (PARTITION BY match_id, role) = 2
)
SELECT role, own.champion, other.champion AS opponent, count(*) AS games,
    count(*) FILTER (own.win) AS wins, wins / games AS win_rate
FROM contested AS own JOIN contested AS other USING (match_id, role)
WHERE own.win <> other.win AND own.champion <> other.champion
GROUP BY role, own.champion, other.champion
