WITH adoptions AS (
    SELECT *, true AS is_adopted FROM {{later_champions}} ANTI JOIN {{early_history}} USING (player_id, champion)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY method, player_id ORDER BY merit DESC, champion, role) AS rank
    FROM (
        SELECT *, unnest(['hybrid', 'popular']) AS method, unnest([score, games]) AS merit
        FROM {{early_candidates}} SEMI JOIN adoptions USING (player_id)
    )
), first_hits AS (
    SELECT method, player_id, min(rank) FILTER (is_adopted) AS first_hit
    FROM ranked LEFT JOIN adoptions USING (player_id, champion)
    GROUP BY method, player_id
)
SELECT method, k, count(player_id) AS players, count(*) FILTER (first_hit <= k) AS hits,
    hits / nullif(players, 0) AS hit_rate, sum(if(first_hit <= k, 1 / first_hit, 0)) / nullif(players, 0) AS mrr
FROM (SELECT method, unnest([1, 2, 3]) AS k FROM (VALUES ('hybrid'), ('popular')) AS methods (method))
LEFT JOIN first_hits USING (method)
GROUP BY method, k
