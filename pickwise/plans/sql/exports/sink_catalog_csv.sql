SELECT champion, lane, tags, difficulty, attack, defense, magic FROM champions
