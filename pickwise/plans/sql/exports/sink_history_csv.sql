SELECT * FROM {{build_history}}
