WITH settings (setting, w1, w2, w3, w4) AS (
    VALUES ('default', 0.4, 0.4, 0.1, 0.1), ('no_similarity', 0, 0.4, 0.1, 0.1), ('no_win_rate', 0.4, 0, 0.1, 0.1),
        ('no_popularity', 0.4, 0.4, 0, 0.1), ('no_difficulty_fit', 0.4, 0.4, 0.1, 0)
), choices AS (
    SELECT setting, player_id, champion, role,
        row_number() OVER (PARTITION BY setting, player_id ORDER BY
            round(w1 * similarity + w2 * win_rate + w3 * popularity + w4 * difficulty_fit, 9) DESC, champion, role
        ) AS rank
    FROM {{candidate_scores}}, settings
    WHERE score IS NOT NULL
    QUALIFY rank <= 3
), defaults AS (SELECT player_id, champion, role, rank AS default_rank FROM choices WHERE setting = 'default')
SELECT setting, count(DISTINCT player_id) AS players, count(rank) AS slots,
    count(*) FILTER (rank = 1 AND default_rank IS DISTINCT FROM 1) AS changed_first,
    count(default_rank) AS kept_slots, count(DISTINCT champion) AS champions
FROM settings LEFT JOIN choices USING (setting) LEFT JOIN defaults USING (player_id, champion, role)
GROUP BY setting
