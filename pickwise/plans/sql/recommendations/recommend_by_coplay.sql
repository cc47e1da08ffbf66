WITH pools AS (SELECT * FROM {{played_items}}),
received AS (
    SELECT player_id, neighbor AS champion, sum(similarity) AS score, count(*)::INT AS sources
    FROM pools JOIN {{champion_coplay}} USING (champion)
    GROUP BY player_id, neighbor
)
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY round(score, 9) DESC, champion)::INT AS rank,
    champion, score, sources
FROM received ANTI JOIN pools USING (player_id, champion)
QUALIFY rank <= 3
