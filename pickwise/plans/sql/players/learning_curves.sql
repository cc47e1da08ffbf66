WITH played AS (
    SELECT * FROM {{flatten_picks}}
    WHERE player_id <> 'BOT' AND champion IS NOT NULL AND match_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, match_id ORDER BY seat) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player_id, champion ORDER BY match_ts, match_id) AS n FROM played
)
SELECT difficulty,
    CASE WHEN n = 1 THEN '1' WHEN n <= 5 THEN '2-5' WHEN n <= 20 THEN '6-20' ELSE '21+' END AS experience,
    count(*) AS games, count(DISTINCT player_id) AS players, count(*) FILTER (win) / count(*) AS win_rate
FROM numbered LEFT JOIN champions USING (champion)
GROUP BY difficulty, experience
