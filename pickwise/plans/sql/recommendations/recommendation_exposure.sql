WITH offered AS (SELECT * FROM {{recommend}}), history AS (SELECT * FROM {{build_history}})
SELECT champion, count(rank) AS slots, count(DISTINCT player_id) AS players,
    count(*) FILTER (rank = 1) AS first_places,
    count(rank) / (SELECT nullif(count(*), 0) FROM offered) AS slot_share,
    coalesce(played, 0) / (SELECT nullif(count(*), 0) FROM history) AS play_share
FROM champions
LEFT JOIN offered USING (champion)
LEFT JOIN (SELECT champion, count(*) AS played FROM history GROUP BY champion) USING (champion)
GROUP BY champion, played
