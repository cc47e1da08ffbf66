-- Every object in the participant list of every dump line.
SELECT line_id, (place - 1)::INT AS seat, landed_at, match_id, match_ts, patch,
    p ->> 'puuid' AS player_id,
    p ->> 'championName' AS champion,
    p ->> 'individualPosition' AS role,
    CASE WHEN json_type(p, 'win') = 'BOOLEAN' THEN (p ->> 'win') = 'true' END AS win,
    CASE WHEN json_type(p, 'kills') LIKE '%BIGINT' THEN TRY_CAST(p ->> 'kills' AS INT) END AS kills,
    CASE WHEN json_type(p, 'deaths') LIKE '%BIGINT' THEN TRY_CAST(p ->> 'deaths' AS INT) END AS deaths,
    CASE WHEN json_type(p, 'assists') LIKE '%BIGINT' THEN TRY_CAST(p ->> 'assists' AS INT) END AS assists
FROM (
    SELECT * EXCLUDE (participants), unnest(participants) AS p, generate_subscripts(participants, 1) AS place
    FROM {{parsed_lines}}
)
WHERE json_type(p) = 'OBJECT'
