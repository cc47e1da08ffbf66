SELECT match_id, line_id, match_ts, picks, copies, first_landed FROM {{latest_copies}}
