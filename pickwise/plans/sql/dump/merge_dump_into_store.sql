WITH paired AS (
    SELECT match_id, stored, incoming,
        CASE
            WHEN stored.seated IS NULL THEN 'inserted'
            WHEN len(stored.seated) = 0 AND incoming.line_id IS NOT NULL THEN 'repaired'
            ELSE 'kept'
        END AS action
    FROM {{documents}} AS stored
    FULL JOIN {{latest_copies}} AS incoming USING (match_id)
)
SELECT match_id, action, NULL::BIGINT AS line_id, stored.match_ts, len(stored.seated)::INT AS picks,
    len(list_filter(stored.seated, lambda p: p.win))::INT AS winners
FROM paired WHERE action = 'kept'
UNION ALL
SELECT match_id, action, incoming.line_id, incoming.match_ts, incoming.picks,
    len(list_filter(incoming.participants, lambda p: json_extract(p, 'win')::TEXT = 'true'))::INT
FROM paired WHERE action <> 'kept'
