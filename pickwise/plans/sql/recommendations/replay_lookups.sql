WITH asked AS (
    SELECT DISTINCT request_id, player_id, requested_at FROM {{resolve_handles}} JOIN lookups USING (request_id)
), recent AS (
    SELECT request_id, player_id, match_id
    FROM asked JOIN {{numbered_matches}} USING (player_id)
    WHERE match_ts < requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY recency) <= 50
), history AS (
    SELECT request_id, player_id, champion, role
    FROM recent JOIN {{checked_picks}} USING (player_id, match_id) WHERE null_field IS NULL
), favorites AS (
    SELECT request_id, role FROM history GROUP BY request_id, role
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, role NULLS LAST) <= 2
), means AS (
    SELECT request_id, player_id, count(*)::INT AS history_games, avg(COLUMNS('attack|defense|magic|difficulty'))
    FROM history LEFT JOIN champions USING (champion) GROUP BY request_id, player_id
), scored AS (
    SELECT request_id, player_id, history_games, champion, role,
        0.4 / (1 + sqrt((champion_attack - attack) ^ 2 + (champion_defense - defense) ^ 2
                + (champion_magic - magic) ^ 2 + (champion_difficulty - difficulty) ^ 2))
            + 0.4 * win_rate + 0.1 * ln(1 + games) + 0.1 * (10 - abs(champion_difficulty - difficulty)) / 10
            AS score
    FROM favorites JOIN {{join_candidates_catalog}} USING (role) JOIN means USING (request_id)
    ANTI JOIN history USING (request_id, champion)
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, champion, role)::INT AS rank,
    player_id, history_games, champion, role, score
FROM scored
WHERE score IS NOT NULL
QUALIFY rank <= 3
