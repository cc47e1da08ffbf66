WITH marked AS (
    SELECT *, match_ts - lag(match_ts) OVER in_order > INTERVAL 90 MINUTES AS follows_break
    FROM {{numbered_matches}} WINDOW in_order AS (PARTITION BY player_id ORDER BY recency DESC)
), numbered AS (
    SELECT *, count(*) FILTER (follows_break) OVER (PARTITION BY player_id ORDER BY recency DESC) AS breaks
    FROM marked
)
SELECT player_id, min(match_ts) AS session_start, max(match_ts) AS session_end, count(*) AS games
FROM numbered
GROUP BY player_id, breaks
