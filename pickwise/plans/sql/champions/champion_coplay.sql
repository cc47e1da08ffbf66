WITH pools AS (SELECT *, count(*) OVER (PARTITION BY champion) AS audience FROM {{played_items}}),
pairs AS (
    SELECT a.champion, b.champion AS neighbor, count(*) AS shared_players,
        count(*) / sqrt(a.audience * b.audience) AS similarity
    FROM pools AS a JOIN pools AS b USING (player_id)
    WHERE a.champion <> b.champion
    GROUP BY a.champion, b.champion, a.audience, b.audience
)
SELECT champion,
    row_number() OVER (PARTITION BY champion ORDER BY round(similarity, 9) DESC, neighbor)::INT AS rank,
    neighbor, shared_players, similarity
FROM pairs
QUALIFY rank <= 10
