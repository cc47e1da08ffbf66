WITH spellings AS (
    SELECT champion, name_key, count(*) AS picks FROM {{normalize_key}} WHERE champion IS NOT NULL GROUP BY ALL
), listed AS (
    SELECT champion AS listed_name, regexp_replace(lower(champion), '[^a-z0]', '', 'g') AS name_key FROM champions
)
SELECT champion, name_key, picks, count(listed_name) AS key_matches,
    CASE
        WHEN bool_or(listed_name = champion) THEN 'exact'
        WHEN key_matches = 1 THEN 'by_key'
        WHEN key_matches > 1 THEN 'ambiguous'
        ELSE 'missing'
    END AS status,
    CASE status WHEN 'exact' THEN champion WHEN 'by_key' THEN min(listed_name) END AS catalog_name
FROM spellings LEFT JOIN listed USING (name_key)
GROUP BY champion, name_key, picks
