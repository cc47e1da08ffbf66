SELECT * FROM {{build_meta}}
