WITH history AS (SELECT * FROM {{build_history}}), requests AS (SELECT * FROM {{resolve_handles}})
SELECT 'catalog' AS dataset, count(*) AS records FROM {{build_catalog}}
UNION ALL SELECT 'assets', count(*) FROM {{build_assets}}
UNION ALL SELECT 'meta', count(*) FROM {{build_meta}}
UNION ALL SELECT 'history', count(*) FROM history
UNION ALL SELECT 'recommendations', count(*) FROM {{recommend}}
UNION ALL SELECT 'reports', count(*) FROM requests SEMI JOIN history USING (player_id)
UNION ALL SELECT 'rejected_requests', count(*) FROM requests ANTI JOIN history USING (player_id)
