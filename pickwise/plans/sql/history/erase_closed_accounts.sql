WITH closed AS (
    SELECT player_id, max(seen_at) AS closed_at, count(*) AS account_rows
    FROM accounts ANTI JOIN {{upsert_accounts}} USING (player_id) GROUP BY player_id
), asked AS (
    SELECT player_id FROM lookups JOIN {{resolve_handles}} USING (request_id)
), seated AS (
    SELECT unnest(list_transform(info.participants, lambda p: p.puuid)) AS player_id FROM matches
), dumped AS {{dump_picks}}
SELECT *,
    (SELECT count(*) FROM match_index WHERE player_id = closed.player_id) AS index_rows,
    (SELECT count(*) FROM asked WHERE player_id = closed.player_id) AS lookup_rows,
    (SELECT count(*) FROM seated WHERE player_id = closed.player_id) AS store_picks,
    (SELECT count(*) FROM dumped WHERE player_id = closed.player_id) AS dump_picks
FROM closed
