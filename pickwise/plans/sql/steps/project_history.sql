SELECT * EXCLUDE (seat, null_field) FROM {{checked_picks}} WHERE null_field IS NULL
