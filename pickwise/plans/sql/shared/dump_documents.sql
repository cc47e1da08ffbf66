-- Each accepted line as a stored match, as far as histories read it. Mistyped wins and counters are null.
SELECT line_id, match_id, match_ts, {
    gameMode: NULL::TEXT, gameVersion: NULL::TEXT, gameDuration: NULL::INT,
    participants: list_transform(participants, lambda p: CASE WHEN json_type(p) = 'OBJECT' THEN {
        puuid: p ->> 'puuid',
        gameName: p ->> 'gameName',
        championName: p ->> 'championName',
        individualPosition: p ->> 'individualPosition',
        teamPosition: p ->> 'teamPosition',
        teamId: NULL::INT,
        win: CASE WHEN json_type(p, 'win') = 'BOOLEAN' THEN (p ->> 'win') = 'true' END,
        kills: CASE WHEN json_type(p, 'kills') LIKE '%BIGINT' THEN TRY_CAST(p ->> 'kills' AS INT) END,
        deaths: CASE WHEN json_type(p, 'deaths') LIKE '%BIGINT' THEN TRY_CAST(p ->> 'deaths' AS INT) END,
        assists: CASE WHEN json_type(p, 'assists') LIKE '%BIGINT' THEN TRY_CAST(p ->> 'assists' AS INT) END,
        totalDamageDealtToChampions: CASE WHEN json_type(p, 'totalDamageDealtToChampions') LIKE '%BIGINT'
            THEN TRY_CAST(p ->> 'totalDamageDealtToChampions' AS INT) END,
        totalDamageTaken: CASE WHEN json_type(p, 'totalDamageTaken') LIKE '%BIGINT'
            THEN TRY_CAST(p ->> 'totalDamageTaken' AS INT) END,
        goldEarned: CASE WHEN json_type(p, 'goldEarned') LIKE '%BIGINT' THEN TRY_CAST(p ->> 'goldEarned' AS INT) END,
        visionScore: CASE WHEN json_type(p, 'visionScore') LIKE '%BIGINT' THEN TRY_CAST(p ->> 'visionScore' AS INT) END
    } END)
} AS info
FROM {{parsed_lines}}
WHERE reason IS NULL
