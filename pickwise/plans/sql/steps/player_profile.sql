SELECT * EXCLUDE (games, matched_games) FROM {{player_profiles}}
