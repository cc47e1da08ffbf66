-- Each non-null participant of each stored match.
SELECT * FROM (
    SELECT match_id, match_ts, info.gameMode, info.gameVersion, info.gameDuration,
        (generate_subscripts(info.participants, 1) - 1)::INT AS seat, unnest(info.participants) AS p
    FROM {{documents}}
)
WHERE p IS NOT NULL
