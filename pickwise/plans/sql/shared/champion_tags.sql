-- Each catalog champion's trimmed, non-empty tags, in order.
SELECT champion,
    list_filter(
        list_transform(
            string_split(coalesce(tags, ''), ','),
            lambda tag: regexp_replace(tag, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')),
        lambda tag: tag <> '') AS tags
FROM champions
