WITH members AS (
    SELECT DISTINCT match_id, team, champion, max((win IS TRUE)::INT) OVER (PARTITION BY match_id, team) AS won
    FROM {{flatten_picks}}
    WHERE team IS NOT NULL
), rated AS (SELECT *, avg(won) OVER (PARTITION BY champion) AS own_rate FROM members)
SELECT a.champion AS champion_a, b.champion AS champion_b, count(*) AS games, avg(a.won) AS win_rate,
    (min(a.own_rate) + min(b.own_rate)) / 2 AS expected_rate
FROM rated AS a JOIN rated AS b USING (match_id, team)
WHERE a.champion < b.champion
GROUP BY a.champion, b.champion
