SELECT request_id, name, tag, player_id,
    CASE WHEN NOT is_valid THEN 'bad_handle' WHEN player_id IS NULL THEN 'unknown_account' ELSE 'ok' END AS status
FROM {{parse_handle}}
LEFT JOIN (
    SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY name, tag ORDER BY seen_at DESC, player_id) = 1
) USING (name, tag)
