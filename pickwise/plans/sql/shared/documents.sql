-- Each stored match once, with its non-null participants.
SELECT DISTINCT ON (match_id) *, coalesce(list_filter(info.participants, lambda p: p IS NOT NULL), []) AS seated
FROM matches
