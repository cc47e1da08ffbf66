WITH RECURSIVE seats AS (
    SELECT DISTINCT match_id, team, player_id FROM {{flatten_picks}} WHERE player_id <> 'BOT' AND team IS NOT NULL
), totaled AS (
    SELECT *, count(DISTINCT match_id) OVER (PARTITION BY player_id) AS total FROM seats
), linked AS (
    SELECT a.player_id, b.player_id AS mate
    FROM totaled AS a JOIN totaled AS b USING (match_id, team)
    WHERE a.player_id <> b.player_id
    GROUP BY a.player_id, b.player_id, a.total, b.total
    HAVING count(DISTINCT match_id) >= 5 AND 5 * count(DISTINCT match_id) >= greatest(a.total, b.total)
), connected AS (
    SELECT player_id, mate FROM linked
    UNION
    SELECT connected.player_id, linked.mate FROM connected JOIN linked ON linked.player_id = connected.mate
)
SELECT *
FROM (SELECT player_id, min(mate) AS group_id, count(*) AS group_size FROM connected GROUP BY player_id)
JOIN (SELECT player_id, count(*)::INT AS links FROM linked GROUP BY player_id) USING (player_id)
