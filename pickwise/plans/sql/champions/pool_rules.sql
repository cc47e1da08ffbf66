WITH pools AS (SELECT * FROM {{played_items}}),
premises AS (
    SELECT player_id, champion AS if_first, NULL AS if_second FROM pools
    UNION ALL
    SELECT player_id, a.champion, b.champion
    FROM pools AS a JOIN pools AS b USING (player_id) WHERE a.champion < b.champion
), counted AS (
    SELECT if_first, if_second, champion AS then_champion, count(*) AS players, if_players, then_players,
        (SELECT count(DISTINCT player_id) FROM pools) AS total
    FROM (SELECT *, count(*) OVER (PARTITION BY if_first, if_second) AS if_players FROM premises)
    JOIN (SELECT *, count(*) OVER (PARTITION BY champion) AS then_players FROM pools) USING (player_id)
    WHERE champion <> if_first AND champion IS DISTINCT FROM if_second
    GROUP BY if_first, if_second, champion, if_players, then_players
)
SELECT if_first, if_second, then_champion, players, players / if_players AS confidence,
    confidence * total / then_players AS lift
FROM counted
WHERE players >= 5 AND players >= total / 100
