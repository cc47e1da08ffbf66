-- The lane of the first list that names each champion.
SELECT champion, arg_min(lane, priority) AS lane FROM lane_rules GROUP BY champion
