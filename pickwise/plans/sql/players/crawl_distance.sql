WITH RECURSIVE listings AS (SELECT DISTINCT player_id, match_id FROM match_index WHERE player_id <> 'BOT'),
players AS (SELECT DISTINCT player_id FROM listings),
most_requested AS (
    SELECT player_id FROM {{resolve_handles}} JOIN players USING (player_id)
    GROUP BY player_id ORDER BY count(*) DESC, player_id LIMIT 1
), reached (player_id, hops) USING KEY (player_id) AS (
    SELECT player_id, 0 FROM most_requested
    UNION ALL
    SELECT DISTINCT fellow.player_id, hops + 1
    FROM reached JOIN listings AS own USING (player_id) JOIN listings AS fellow USING (match_id)
    WHERE fellow.player_id NOT IN (SELECT player_id FROM recurring.reached)
)
SELECT * FROM players LEFT JOIN reached USING (player_id)
