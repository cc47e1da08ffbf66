"""Synthetic season data for tests, with learnable patterns and a range of data quality issues.

Players prefer a role and a style of champion, champions differ in strength, and stat distributions vary by
role. The invalid documents and lines are corrupted on purpose.
"""

import json
import math
from datetime import timedelta
from pathlib import Path
from random import Random

from pickwise.rules import BOT, CUTOFF, ROLES, STYLES
from tests.support.builders import (
    at_minute,
    champion,
    append_rows,
    make_document,
    make_match_index,
    make_line,
    match,
    make_pick,
)

PLAYERS = 150
CHAMPIONS = 60
MATCHES = 700
DUMP_MATCHES = 1_400
WEEKS = 5
# One champion is missing from the catalog, and another has all-zero features.
UNLISTED, BLANK = 7, 8

# The last two names sort differently in code point order and UTF-16 order.
EDGE_CASE_NAMES = (
    "",
    "null",
    " pad ",
    'say "hi"; bye',
    "tab\there",
    "two\nlines",
    "back\\",
    "É",
    "ｚ",
    "🦊",
)
MALFORMED_LINES = (
    None,
    "",
    " \t",
    "<html></html>",
    "[]",
    "7",
    "null",
    '{"status": 429}',
    '{"info": []}',
)
TAGS = (
    "Scout",
    "Scout,Caster",
    " Caster\t, ,Bulwark,Caster",
    "\u00a0Bulwark",
    "",
    None,
)


def champion_name(number: int) -> str:
    """Return the name for a champion number. Numbers cycle through the five roles and change style every five."""
    return f"Hero{chr(97 + number // 26)}{chr(97 + number % 26)}"


def get_style(number: int) -> str:
    """Return the style for a champion number, or the preferred style for a player number."""
    return STYLES[number // len(ROLES) % len(STYLES)]


def write_season(folder: Path, seed: int = 0) -> str:
    """Write all nine input tables, and return the data folder."""
    rng = Random(seed)
    clean_matches = [
        _generate_match(rng, number) for number in range(MATCHES + DUMP_MATCHES - 100)
    ]
    stored_matches = [
        _maybe_corrupt_match(rng, *row) for row in clean_matches[:MATCHES]
    ]
    accounts = _generate_accounts(rng)
    tables = {
        "matches": _shuffle_with_duplicates(rng, stored_matches[10:]),
        "match_index": _shuffle_with_duplicates(
            rng,
            [
                *make_match_index(clean_matches[:MATCHES])[:-5],
                ("hermit", "lost", at_minute(0)),
            ],
        ),
        "match_lines": _generate_match_lines(rng, clean_matches[-DUMP_MATCHES:]),
        "accounts": _shuffle_with_duplicates(rng, accounts),
        "lookups": _shuffle_with_duplicates(rng, _lookups(rng, accounts)),
        "champions": _champions(rng),
        **_generate_catalog(rng),
    }
    for name, rows in tables.items():
        append_rows(folder, name, rows)
    return str(folder)


def _player_id(number: int) -> str:
    return (
        f"p{EDGE_CASE_NAMES[number]}" if number < len(EDGE_CASE_NAMES) else f"p{number}"
    )


def _random_timestamp(rng: Random):
    """Return a timestamp in half-hour steps, so ties and boundary values (including the cutoff) are common."""
    return (
        CUTOFF if rng.random() < 0.01 else at_minute(30 * rng.randrange(WEEKS * 7 * 48))
    )


def _generate_match(rng: Random, number: int) -> tuple:
    mode = rng.choices(
        ["RANKED", "CASUAL", "BRAWL", "PRACTICE", None], [80, 6, 3, 10, 1]
    )[0]
    players_by_role = [
        rng.sample(range(role, PLAYERS, len(ROLES)), 2) for role in range(len(ROLES))
    ]
    for role in (0, 1):
        if (
            players_by_role[role][0] < 25
            and players_by_role[role][0] + 1 not in players_by_role[role + 1]
        ):
            players_by_role[role + 1][0] = players_by_role[role][0] + 1
    if rng.random() < 0.15:
        players_by_role.reverse()
    lineup = [
        (players_by_role[role][team], role, team)
        for team in (0, 1)
        for role in range(len(ROLES))
    ]
    champion_ids = [_choose_champion(rng, player, role) for player, role, _ in lineup]
    strength_diff = sum(champion_id % 2 for champion_id in champion_ids[:5]) - sum(
        champion_id % 2 for champion_id in champion_ids[5:]
    )
    winning_team = int(rng.random() > 1 / (1 + math.exp(-strength_diff)))
    started_at = _random_timestamp(rng)
    participants = [
        make_pick(
            BOT if mode == "PRACTICE" and role else _player_id(player),
            champion_name(champion_id),
            "" if mode == "BRAWL" else ROLES[role],
            team == winning_team,
            gameName=EDGE_CASE_NAMES[
                (player + started_at.day // 12 * (player % 3 == 0))
                % len(EDGE_CASE_NAMES)
            ],
            teamId=100 + 100 * team,
            kills=rng.randint(0, 12 - 2 * role),
            deaths=rng.choice([0, 3, 8, 40]),
            assists=rng.randint(0, 20),
            goldEarned=rng.randint(9_000, 11_000) * (6 - role),
            visionScore=rng.randint(8, 12) * (role + 1),
        )
        for (player, role, team), champion_id in zip(lineup, champion_ids)
    ]
    version = rng.choices(
        ["15.9.1", "15.10.675.2", "15.11", "16.1.2", "dev", None], [9, 9, 5, 2, 1, 1]
    )[0]
    return match(
        f"XA_{number}", started_at, participants, gameMode=mode, gameVersion=version
    )


def _choose_champion(rng: Random, player: int, role: int) -> int:
    if rng.random() < 0.1:
        return rng.randrange(CHAMPIONS)
    candidates = range(role, CHAMPIONS, len(ROLES))
    return rng.choices(
        candidates,
        [
            25 if get_style(champion_id) == get_style(player) else 1
            for champion_id in candidates
        ],
    )[0]


def _maybe_corrupt_match(rng: Random, match_id: str, started_at, info: dict) -> tuple:
    """Return the match unchanged, or occasionally with one of the defects found in fetched documents."""
    participants = info["participants"]
    first = participants[0]
    name = participants[0]["championName"]
    participant_variants = [
        None,
        [],
        [None],
        [None, *participants[1:]],
        participants[:7],
        participants + participants,
        participants
        + [
            pick | {"teamId": 300 - pick["teamId"], "gameName": "twin"}
            for pick in participants[:2]
        ],
        [first | {rng.choice(list(first)): None}, *participants[1:]],
        [first | {rng.choice(["gameName", "championName"]): None}, *participants],
        [first | {"kills": -1}, *participants[1:]],
        [
            first | {"championName": rng.choice([name.lower(), f"{name} ", "???", ""])},
            *participants[1:],
        ],
        [
            first
            | {
                "championName": participants[1]["championName"],
                "individualPosition": "Invalid",
            },
            *participants[1:],
        ],
        [pick | {"win": False} for pick in participants],
    ]
    corrupt_matches = [
        (match_id, started_at, info | {"participants": variant})
        for variant in participant_variants
    ]
    corrupt_matches += [
        (match_id, started_at, variant)
        for variant in (None, info | {"gameDuration": 0})
    ]
    corrupt_matches += [(match_id, None, info)]
    return (
        rng.choice(corrupt_matches)
        if rng.random() < 0.15
        else (match_id, started_at, info)
    )


def _generate_match_lines(rng: Random, matches: list[tuple]) -> list[tuple]:
    lines = []
    for line_id, row in enumerate(_shuffle_with_duplicates(rng, matches)):
        document = make_document(*_maybe_corrupt_match(rng, *row))
        text = json.dumps(document)
        variants = [
            rng.choice(MALFORMED_LINES),
            text[: rng.randrange(1, len(text))],
            f"{text} x",
            f"[{text}]",
            f" {json.dumps(document, sort_keys=True, ensure_ascii=False)} ",
            text.replace('"deaths": 3', '"deaths": "n/a"'),
            text.replace('"win": true', '"win": "true"', 1),
            text.replace('"participants": [{', '"participants": [5, [], {'),
            text.replace('"gameCreation": ', '"gameCreation": "soon", "was": '),
            text.replace("matchId", "otherId"),
        ]
        ingested_at = row[1] + timedelta(days=rng.choice([-1, 0, 1, 2, 40]))
        text = rng.choice(variants) if rng.random() < 0.12 else text
        lines.append(
            make_line(line_id, text, ingested_at, rng.choice(["c0", "c0", "c1", None]))
        )
    return lines


def _generate_accounts(rng: Random) -> list[tuple]:
    rows = [
        (_player_id(number), f"Name{number}", "EU", at_minute(0))
        for number in range(PLAYERS + 5)
    ]
    for _ in range(80):
        name, tag = rng.choice([*EDGE_CASE_NAMES, None, "a#b", "Name3"]), rng.choice(
            ["EU", "", None]
        )
        rows.append(
            (
                _player_id(rng.randrange(30)),
                name,
                tag,
                rng.choice([at_minute(-60), at_minute(0), CUTOFF]),
            )
        )
    return [*rows, (BOT, "Bot", "EU", at_minute(0)), ("p40", None, None, CUTOFF)]


def _lookups(rng: Random, accounts: list[tuple]) -> list[tuple]:
    handles = [f"{name}#{tag}" for _, name, tag, _ in accounts]
    handles += [None, "", "#", "Name1", "name1#eu", "Bot#EU"] * 4 + ["Name20#EU"] * 130
    timestamps = [
        _random_timestamp(rng) - timedelta(microseconds=rng.choice([0, 0, 1]))
        for _ in range(600)
    ]
    return [
        (request_id, timestamp, rng.choice(handles))
        for request_id, timestamp in enumerate(timestamps)
    ]


def _champions(rng: Random) -> list[tuple]:
    rows = {}
    for number in range(CHAMPIONS):
        features = {
            style: rng.randint(1, 3) + 6 * (style == get_style(number))
            for style in STYLES
        }
        details = {
            "tags": rng.choice(TAGS),
            "lane": rng.choice([ROLES[number % 5], "Mid", None]),
        }
        rows[number] = champion(
            champion_name(number), **features, difficulty=number % 10, **details
        )
    del rows[UNLISTED]
    rows[BLANK] = champion(champion_name(BLANK), 0, 0, 0, 0)
    rows[9] = champion(champion_name(9), magic=None)
    rows[10] = champion("Hero Ak")
    return [
        *rows.values(),
        champion("Hero'Ak2"),
        champion("Retired", None, None, None, None),
        champion("É"),
    ]


def _generate_catalog(rng: Random) -> dict[str, list[tuple]]:
    versions = ["15.11.2", "15.11.1", "15.10.1", "15.9.2", "15.9.1", "legacy"]
    docs = []
    for version in ["16.1.1", *versions[:-1]]:
        data = {
            name: {
                "id": name,
                "name": rng.choices(
                    [name, f"{name} é", "", None, "Heroaa"], [20, 3, 1, 1, 1]
                )[0],
                "tags": rng.choice(
                    [["Scout", "Caster"]] * 20 + [["Caster", "Scout"], [], None]
                ),
                "info": {
                    "attack": rng.choice([0, 4, 4, 4]),
                    "defense": 2,
                    "magic": 7,
                    "difficulty": 3,
                },
            }
            for name in map(champion_name, rng.sample(range(CHAMPIONS), CHAMPIONS - 3))
        }
        data |= {"Again": {"id": "Heroab", "name": "Second; name"}, "Nameless": {}}
        text = json.dumps(
            {"type": "champion", "data": data}, indent=rng.choice([None, 2])
        )
        docs.append((version, text[:-9] if version == "15.9.2" else text))
    rules = [
        (champion_id % 5, ROLES[champion_id % 5].title(), champion_name(champion_id))
        for champion_id in range(CHAMPIONS - 9)
    ]
    return {
        "catalog_docs": docs,
        "catalog_versions": list(enumerate(versions)),
        "lane_rules": _shuffle_with_duplicates(
            rng, [*rules, (0, "Top", champion_name(3))]
        ),
    }


def _shuffle_with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Return the rows shuffled, with a sample duplicated and the first row repeated many times."""
    rows = rows + rng.sample(rows, len(rows) // 20) + [rows[0]] * (len(rows) // 10)
    return rng.sample(rows, len(rows))
