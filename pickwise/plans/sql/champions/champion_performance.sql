WITH counted AS (
    SELECT *, sum(kills) OVER (PARTITION BY match_id, team) AS team_kills
    FROM {{flatten_picks}}
    WHERE champion IS NOT NULL AND team IS NOT NULL AND duration > 0 AND kills >= 0 AND deaths >= 0
        AND assists >= 0 AND damage_dealt >= 0 AND damage_taken >= 0 AND gold >= 0 AND vision >= 0
)
SELECT champion, role, count(*) AS games, (sum(kills) + sum(assists)) / greatest(sum(deaths), 1) AS kda,
    sum(damage_dealt) / (sum(duration) / 60) AS damage_per_min,
    sum(damage_taken) / (sum(duration) / 60) AS taken_per_min,
    sum(gold) / (sum(duration) / 60) AS gold_per_min,
    sum(vision) / (sum(duration) / 60) AS vision_per_min,
    (sum(kills) + sum(assists)) / nullif(sum(team_kills), 0) AS kill_participation
FROM counted
GROUP BY champion, role
