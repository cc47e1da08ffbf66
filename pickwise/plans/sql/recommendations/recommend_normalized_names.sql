WITH picks AS (
    SELECT NULL AS player_id, champion, role, win FROM {{dump_picks}}
    UNION ALL
    SELECT player_id, champion, role, win = 1 FROM {{build_history}}
), spellings AS (
    SELECT regexp_replace(lower(champion), '[^a-z0-9]', '', 'g') AS name_key, min(champion) AS listed_name
    FROM champions GROUP BY name_key HAVING name_key <> ''
), respelled AS (
    SELECT player_id, role, win,
        if(champion IN (SELECT champion FROM champions), champion, coalesce(listed_name, champion)) AS champion
    FROM picks LEFT JOIN spellings ON name_key = regexp_replace(lower(champion), '[^a-z0-9]', '', 'g')
), meta AS (
    SELECT champion, role, count(*) FILTER (win) / count(*) AS win_rate, count(*) AS games
    FROM respelled WHERE player_id IS NULL GROUP BY champion, role HAVING games > 100
), history AS (SELECT * FROM respelled WHERE player_id IS NOT NULL),
favorites AS (
    SELECT player_id, role FROM history GROUP BY player_id, role
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, role NULLS LAST) <= 2
), means AS (
    SELECT player_id, avg(COLUMNS('attack|defense|magic|difficulty'))
    FROM history JOIN champions USING (champion) GROUP BY player_id
), scored AS (
    SELECT player_id, champion, role, win_rate, games,
        0.4 / (1 + sqrt((own.attack - means.attack) ^ 2 + (own.defense - means.defense) ^ 2
                + (own.magic - means.magic) ^ 2 + (own.difficulty - means.difficulty) ^ 2))
            + 0.4 * win_rate + 0.1 * ln(1 + games) + 0.1 * (10 - abs(own.difficulty - means.difficulty)) / 10
            AS score
    FROM favorites JOIN meta USING (role) JOIN means USING (player_id) JOIN champions AS own USING (champion)
    ANTI JOIN history USING (player_id, champion)
)
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY score DESC, champion, role)::INT AS rank,
    champion, role, win_rate, games, score
FROM scored
WHERE score IS NOT NULL
QUALIFY rank <= 3
