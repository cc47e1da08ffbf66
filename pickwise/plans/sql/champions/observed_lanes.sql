WITH usual AS (
    SELECT champion, role, count(*) AS games, sum(count(*)) OVER (PARTITION BY champion)::BIGINT AS total
    FROM {{flatten_picks}}
    WHERE game_mode = 'RANKED' AND role IS NOT NULL
    GROUP BY champion, role
    QUALIFY row_number() OVER (PARTITION BY champion ORDER BY count(*) DESC, role) = 1
)
SELECT champion, lane AS catalog_lane, coalesce(total, 0) AS picks, role AS observed_role,
    games / total AS share, lane = role AS agrees
FROM champions LEFT JOIN usual USING (champion)
