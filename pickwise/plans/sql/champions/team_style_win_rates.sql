WITH styles AS (
    SELECT champion,
        CASE greatest(attack, defense, magic)
            WHEN attack THEN 'attack' WHEN defense THEN 'defense' WHEN magic THEN 'magic' END AS style
    FROM champions
), mixes AS (
    SELECT count(*) FILTER (style = 'attack')::INT AS attack_picks,
        count(*) FILTER (style = 'defense')::INT AS defense_picks,
        count(*) FILTER (style = 'magic')::INT AS magic_picks, max((win IS TRUE)::INT) AS won
    FROM {{flatten_picks}} LEFT JOIN styles USING (champion)
    WHERE team IS NOT NULL
    GROUP BY match_id, team
    HAVING count(*) = 5 AND count(style) = 5
)
SELECT attack_picks, defense_picks, magic_picks, count(*) AS sides, avg(won) AS win_rate FROM mixes GROUP BY ALL
