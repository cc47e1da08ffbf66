SELECT player_id, rank, (count(*) OVER (PARTITION BY player_id))::INT AS cards, champion, splash,
    len(cleaned.tags)::INT AS tag_count, coalesce(array_to_string(cleaned.tags, '|'), '') AS tag_list
FROM {{format_recommendations}}
JOIN {{champion_tags}} AS cleaned USING (champion)
