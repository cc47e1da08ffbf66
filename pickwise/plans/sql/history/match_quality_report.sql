WITH stored AS (SELECT * FROM {{documents}}),
picks AS (SELECT match_id, p.* FROM {{participants}}),
findings AS (
    SELECT 'no_time' AS rule, match_id FROM stored WHERE match_ts IS NULL
    UNION SELECT 'no_picks', match_id FROM stored WHERE len(seated) = 0
    UNION SELECT 'not_ten', match_id FROM stored WHERE len(seated) NOT IN (0, 10)
    UNION SELECT 'repeated_player', match_id FROM picks
        WHERE puuid <> 'BOT' GROUP BY match_id, puuid HAVING count(*) > 1
    UNION SELECT 'null_field', match_id
        FROM (SELECT * FROM picks EXCEPT SELECT * FROM picks WHERE COLUMNS(*) IS NOT NULL)
    UNION SELECT 'negative_counter', match_id FROM picks
        WHERE least(kills, deaths, assists, totalDamageDealtToChampions, totalDamageTaken, goldEarned,
            visionScore) < 0
    UNION SELECT 'no_winner', match_id FROM picks GROUP BY match_id HAVING count(*) FILTER (win) = 0
    UNION SELECT 'unknown_champion', match_id FROM picks
        WHERE championName IS NOT NULL AND championName NOT IN (SELECT champion FROM champions)
), rules AS (
    SELECT unnest(['no_time', 'no_picks', 'not_ten', 'repeated_player', 'null_field', 'negative_counter',
        'no_winner', 'unknown_champion']) AS rule
)
SELECT rule, count(match_id) AS violations, (SELECT count(*) FROM stored) AS checked,
    min(match_id) AS example_match
FROM rules LEFT JOIN findings USING (rule)
GROUP BY rule
