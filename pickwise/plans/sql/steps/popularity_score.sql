SELECT champion, role, games, ln(1 + games) AS popularity FROM {{build_meta}}
