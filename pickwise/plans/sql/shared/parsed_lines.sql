-- Each dump line with the match it holds, and the reason for rejecting it, if any.
WITH documents AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(line AS JSON)) = 'OBJECT' THEN TRY_CAST(line AS JSON) END AS doc
    FROM match_lines
), fields AS (
    SELECT *,
        doc ->> '$.metadata.matchId' AS match_id,
        CASE WHEN json_type(doc, '$.info.gameCreation') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.info.gameCreation' AS BIGINT) END AS created_millis,
        nullif(regexp_extract(doc ->> '$.info.gameVersion', '^[0-9]+\.[0-9]+'), '') AS patch,
        json_extract(doc, '$.info.participants[*]') AS participants,
        coalesce(len(list_filter(participants, lambda p: json_type(p) = 'OBJECT')), 0)::INT AS picks
    FROM documents
)
SELECT line_id, collector, landed_at, match_id, created_millis, patch, participants, picks,
    epoch_ms(created_millis) AS match_ts,
    CASE
        WHEN line IS NULL OR regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
        WHEN doc IS NULL THEN 'malformed'
        WHEN picks = 0 THEN 'no_picks'
        WHEN match_id IS NULL THEN 'no_match_id'
        WHEN created_millis IS NULL THEN 'no_time'
    END AS reason
FROM fields
