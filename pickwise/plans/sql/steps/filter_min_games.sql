SELECT champion, role, games FROM {{build_meta}}
