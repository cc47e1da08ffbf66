SELECT * EXCLUDE (seat, null_field)
FROM {{checked_picks}}
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY match_ts DESC NULLS LAST, match_id DESC) <= 50
    AND null_field IS NULL
