WITH recovered AS (
    SELECT match_id, match_ts, info FROM {{dump_documents}} SEMI JOIN {{merge_dump_into_store}} USING (line_id)
), stored AS (
    SELECT * FROM main.matches ANTI JOIN recovered USING (match_id) UNION ALL SELECT * FROM recovered
), open_accounts AS {{upsert_accounts}}
SELECT * FROM (
    WITH matches AS (SELECT * FROM stored), accounts AS (SELECT * FROM open_accounts)
    SELECT request_id, player_id, history_games, recovered_games, report.* EXCLUDE (request_id)
    FROM {{player_report}} AS report
    JOIN (SELECT request_id, player_id FROM {{resolve_handles}}) USING (request_id)
    JOIN (
        SELECT player_id, count(*)::INT AS history_games, count(recovered.match_id)::INT AS recovered_games
        FROM {{build_history}} LEFT JOIN recovered USING (match_id) GROUP BY player_id
    ) USING (player_id)
)
