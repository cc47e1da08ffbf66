-- The attribute table of every usable catalog document.
SELECT version, name AS champion, coalesce(lane, 'Other') AS lane,
    if(tags = [], '', array_to_string(list_transform(tags, lambda tag: coalesce(tag, '')), ',')) AS tags,
    difficulty, attack, defense, magic
FROM {{catalog_entries}} LEFT JOIN {{lanes}} AS lanes ON lanes.champion = name
