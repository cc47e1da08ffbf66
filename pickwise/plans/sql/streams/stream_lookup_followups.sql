WITH asked AS (
    SELECT DISTINCT request_id, player_id, requested_at FROM {{resolve_handles}} JOIN lookups USING (request_id)
)
SELECT request_id, match_id, player_id, champion, win = 1 AS win,
    (epoch_us(match_ts) - epoch_us(requested_at)) // 1000000 AS wait_seconds
FROM asked JOIN {{checked_picks}} USING (player_id)
WHERE match_ts >= requested_at AND match_ts < requested_at + INTERVAL 60 MINUTES
