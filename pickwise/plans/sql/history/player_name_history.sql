WITH named AS (
    SELECT player_id, player_name, match_ts, match_id
    FROM {{flatten_picks}}
    WHERE player_id IS NOT NULL AND player_name IS NOT NULL AND match_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, match_id ORDER BY seat) = 1
), marked AS (
    SELECT *, player_name IS DISTINCT FROM lag(player_name) OVER in_order AS is_renamed
    FROM named WINDOW in_order AS (PARTITION BY player_id ORDER BY match_ts, match_id)
), numbered AS (
    SELECT *, sum(is_renamed::INT) OVER (PARTITION BY player_id ORDER BY match_ts, match_id)::INT AS period
    FROM marked
)
SELECT player_id, period, player_name, min(match_ts) AS valid_from,
    lead(min(match_ts)) OVER (PARTITION BY player_id ORDER BY period) AS valid_to, count(*) AS games
FROM numbered
GROUP BY player_id, period, player_name
