WITH old AS (
    SELECT player_id, champion, role,
        row_number() OVER (PARTITION BY player_id ORDER BY score DESC, champion, role)::INT AS old_rank
    FROM {{early_candidates}}
    QUALIFY old_rank <= 3
), moves AS (
    SELECT player_id, champion, role,
        CASE WHEN old_rank IS NULL THEN 'added' WHEN rank IS NULL THEN 'dropped' ELSE 'moved' END AS change,
        old_rank, rank AS new_rank
    FROM old FULL JOIN {{recommend}} USING (player_id, champion, role)
    WHERE old_rank IS DISTINCT FROM rank
)
SELECT moves.*, played.champion IS NOT NULL AS now_played
FROM moves LEFT JOIN {{played_items}} AS played USING (player_id, champion)
