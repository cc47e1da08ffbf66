SELECT * FROM {{item_role_stats}} WHERE games > 100
