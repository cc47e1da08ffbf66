WITH played AS (
    SELECT * FROM {{flatten_picks}}
    WHERE player_id IS NOT NULL AND match_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, match_id ORDER BY seat) = 1
)
SELECT player_id, match_id, (count(*) OVER past)::INT AS past_games,
    avg((win IS TRUE)::INT) OVER past AS win_rate, avg(kills) OVER past AS kills,
    avg(attack) OVER past AS attack, avg(defense) OVER past AS defense,
    avg(magic) OVER past AS magic, avg(difficulty) OVER past AS difficulty
FROM played LEFT JOIN champions USING (champion)
WINDOW past AS (PARTITION BY player_id ORDER BY match_ts, match_id ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
