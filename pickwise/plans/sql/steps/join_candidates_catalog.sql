SELECT champion, role, win_rate, games, attack AS champion_attack, defense AS champion_defense,
    magic AS champion_magic, difficulty AS champion_difficulty
FROM {{build_meta}} LEFT JOIN champions USING (champion)
