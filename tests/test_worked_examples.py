"""Test named queries on small synthetic inputs against hand-computed results. Each case includes a tie or a null."""

import json
from math import sqrt

import pytest
from pytest import approx

from pickwise.plans.index import get_named_queries
from pickwise.sources.schemas import INPUT_TABLES
from tests.support.builders import (
    at_minute,
    champion,
    append_rows,
    make_match_index,
    make_line,
    match,
    make_pick,
)
from tests.support.compare import rows

MINUTES_PER_DAY = 24 * 60
MINUTES_AFTER_CUTOFF = 30 * MINUTES_PER_DAY


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner. By default, match_index is derived from matches and other omitted tables are empty."""

    def run_query(name: str, *columns: str, **tables: list) -> list[tuple]:
        tables.setdefault("match_index", make_match_index(tables.get("matches", [])))
        for table in INPUT_TABLES:
            append_rows(tmp_path, table, tables.get(table, []))
        return rows(get_named_queries()[name](spark, str(tmp_path)), *columns)

    return run_query


def make_matches(*lineups: dict | list, start: int = 0, **fields) -> list[tuple]:
    """Build one match per lineup, one minute apart. A lineup is a single pick or a list of picks."""
    return [
        match(
            f"m{minute:06}",
            at_minute(minute),
            picks if isinstance(picks, list) else [picks],
            **fields,
        )
        for minute, picks in enumerate(lineups, start)
    ]


def make_picks_with_wins(
    name: str, games: int, wins: int, role: str | None = "TOP"
) -> list[dict]:
    return [
        make_pick(champion=name, role=role, win=game < wins) for game in range(games)
    ]


def dump(matches: list[tuple]) -> list[tuple]:
    return [make_line(*indexed_match) for indexed_match in enumerate(matches)]


def pools(**players: str) -> list[tuple]:
    """Build one match per player and champion, given each player's pool as a string of one-letter champion names."""
    return make_matches(
        *(
            make_pick(player, name)
            for player, names in players.items()
            for name in names
        )
    )


def catalog(version: str, **entries: dict) -> tuple:
    return version, json.dumps(
        {
            "data": {
                key: {"id": key, "name": key} | entry for key, entry in entries.items()
            }
        }
    )


def make_head_to_head_picks(winner: str, loser: str, role: str = "TOP") -> list[dict]:
    return [make_pick("x", winner, role), make_pick("y", loser, role, win=False)]


class TestDump:
    def test_collector_health(self, run):
        first, second = make_matches(make_pick(), make_pick())
        lines = [
            make_line(2, first, at_minute(MINUTES_PER_DAY), "a"),
            make_line(1, first, at_minute(MINUTES_PER_DAY), None),
            make_line(3, second, at_minute(MINUTES_PER_DAY + 3), "a"),
        ]
        assert run(
            "collector_health",
            match_lines=[*lines, make_line(4, "<html>", collector="b")],
        ) == [
            (None, 1, 0, 0, 0, 86_400),
            ("a", 2, 0, 1, 1, 86_460),
            ("b", 1, 1, 0, 0, None),
        ]

    def test_deduplicated_meta_keeps_latest_record(self, run):
        duplicates = [
            match("m", at_minute(0), make_picks_with_wins("Archer", games, wins))
            for games, wins in [(300, 0), (150, 0), (104, 26)]
        ]
        lines = [
            make_line(9, duplicates[0], at_minute(0)),
            make_line(1, duplicates[1], at_minute(1)),
            make_line(2, duplicates[2], at_minute(1)),
        ]
        assert run("meta_deduplicated", match_lines=lines) == [
            ("Archer", "TOP", 0.25, 104, 554)
        ]

    def test_patch_shifts_compare_only_numerically_consecutive_patches(self, run):
        picks_by_version = {
            "15.9.1": make_picks_with_wins("Archer", 2, 0)
            + make_picks_with_wins("Witch", 2, 2),
            "15.10.1": make_picks_with_wins("Archer", 2, 2),
            "15.11.1": make_picks_with_wins("Archer", 1, 1)
            + make_picks_with_wins("Witch", 3, 0),
        }
        lines = dump(
            [
                match("m", at_minute(0), picks, gameVersion=version)
                for version, picks in picks_by_version.items()
            ]
        )
        assert run("patch_shifts", match_lines=lines) == [
            ("15.10", "Archer", "TOP", "15.9", 2, 2, 1, 2, 2),
            ("15.11", "Archer", "TOP", "15.10", 1, 2, 0, 0.25, None),
        ]

    def test_tier_list(self, run):
        records = [
            ("Zero", 101, 0),
            ("Bard", 102, 51),
            ("Archer", 102, 51),
            ("Witch", 400, 200),
            ("Odd", 200, 200, ""),
        ]
        lines = dump(
            make_matches(*(make_picks_with_wins(*record) for record in records))
        )
        actual = run("tier_list", "rank", "champion", "lower_bound", match_lines=lines)
        small_sample_bound, large_sample_bound = (
            approx(0.5 - 0.98 / sqrt(games + 1.96**2)) for games in (102, 400)
        )
        assert actual == [
            (1, "Witch", large_sample_bound),
            (2, "Archer", small_sample_bound),
            (3, "Bard", small_sample_bound),
            (4, "Zero", 0),
        ]

    def test_smoothing_shrinks_sampling_noise_toward_role_mean(self, run):
        # In TOP the squared deviations sum to 2 and sampling noise explains 0.25, leaving a variance of 1.75 / 4.
        records = [
            ("Archer", 4, 4),
            ("Witch", 4, 0),
            ("Archer", 2, 1, None),
            ("Witch", 3, 1, None),
        ]
        lines = dump(
            make_matches(*(make_picks_with_wins(*record) for record in records))
        )
        assert run(
            "meta_smoothed",
            "role",
            "champion",
            "trust",
            "smoothed_win_rate",
            match_lines=lines,
        ) == [
            (None, "Archer", 0, 0.4),
            (None, "Witch", 0, 0.4),
            ("TOP", "Archer", 0.875, 0.9375),
            ("TOP", "Witch", 0.875, 0.0625),
        ]


class TestCatalog:
    VERSIONS = [(0, "9.1.1"), (1, "15.10.1"), (2, "15.1.1")]
    RULES = [(2, "Top", "Star Drake"), (1, "Mid", "Star Drake"), (2, "Top", "Retired")]

    def test_assigns_lane_by_display_name(self, run):
        matches = make_matches(
            [
                make_pick(champion=name)
                for name in ("StarDrake", "Witch", "Retired", None)
            ]
        )
        docs = [catalog("9.1.1", StarDrake={"name": "Star Drake"}, Witch={})]
        docs.append(catalog("15.1.1", Witch={"name": "Retired"}))
        tables = {
            "catalog_docs": docs,
            "catalog_versions": self.VERSIONS,
            "lane_rules": self.RULES,
        }
        assert run("assign_lane", "champion", "lane", matches=matches, **tables) == [
            (None, "Other"),
            ("Retired", "Top"),
            ("StarDrake", "Mid"),
            ("Witch", "Other"),
        ]

    def test_coverage(self, run):
        latest_doc = catalog("9.1.1", A={"name": "Star Drake"}, B={"name": None})
        docs = [latest_doc, ("15.10.1", '{"data":'), catalog("16", A={})]
        actual = run(
            "catalog_coverage",
            catalog_docs=docs,
            catalog_versions=self.VERSIONS,
            lane_rules=self.RULES,
        )
        assert actual == [
            ("15.1.1", False, 0, 0),
            ("15.10.1", False, 0, 0),
            ("9.1.1", True, 2, 1),
        ]

    def test_changes_skip_versions_without_documents(self, run):
        old_doc = catalog(
            "15.1.1",
            Same={},
            Gone={},
            Edited={"tags": ["a", "b"], "info": {"magic": 0}},
        )
        new_doc = catalog(
            "9.1.1", Edited={"tags": ["b", "a"]}, New={}, Same={"title": "ignored"}
        )
        assert run(
            "catalog_changes",
            catalog_docs=[old_doc, new_doc],
            catalog_versions=self.VERSIONS,
        ) == [
            ("9.1.1", "Edited", "15.1.1", "changed", "tags,magic"),
            ("9.1.1", "Gone", "15.1.1", "removed", None),
            ("9.1.1", "New", "15.1.1", "added", None),
        ]

    def test_name_audit(self, run):
        matches = make_matches(
            [
                make_pick(champion=name)
                for name in ("Unit 1", "unit", "StarDrake", "StarDrake", "Ñ0", None)
            ]
        )
        champions = [champion(name) for name in ("Unit 1", "Unit 2", "Star Drake")]
        assert run("name_match_audit", matches=matches, champions=champions) == [
            ("StarDrake", "stardrake", 2, 1, "by_key", "Star Drake"),
            ("Unit 1", "unit", 1, 2, "exact", "Unit 1"),
            ("unit", "unit", 1, 2, "ambiguous", None),
            ("Ñ0", "0", 1, 0, "missing", None),
        ]

    def test_joins_catalog_features_by_match_patch(self, run):
        matches = [
            match(patch, at_minute(0), [make_pick()], gameVersion=f"{patch}.7")
            for patch in ("15.1", "15.10", "9.1", "dev")
        ]
        features = {"15.1.1": {"attack": 2, "magic": 1}, "15.10.1": {"attack": 5}}
        docs = [
            catalog(version, Archer={"info": info})
            for version, info in features.items()
        ]
        actual = run(
            "profiles_by_patch_catalog",
            matches=matches,
            catalog_docs=docs,
            catalog_versions=self.VERSIONS,
        )
        assert actual == [("ana", 4, 2, 3.5, None, 1, None)]


class TestHistories:
    def test_backlog(self, run):
        matches = [
            *make_matches(*[make_pick()] * 50, start=10),
            ("failed", None, None),
            match("empty", at_minute(0), [None]),
        ]
        index_rows = [
            ("ana", "lost", at_minute(0)),
            ("bo", "lost", at_minute(1)),
            ("bo", "lost", at_minute(1)),
        ]
        index_rows += [("ana", "failed", at_minute(2)), ("bo", "empty", at_minute(3))]
        assert run(
            "fetch_backlog",
            matches=matches,
            match_index=make_match_index(matches) + index_rows,
        ) == [
            ("empty", "empty", at_minute(3), 1, 1),
            ("failed", "failed", at_minute(2), 1, 0),
            ("lost", "missing", at_minute(1), 2, 1),
        ]

    def test_quality_report(self, run):
        bot_picks = [make_pick("BOT")] * 10
        invalid_picks = [
            make_pick(win=None),
            make_pick(champion="archer", win=False, deaths=-1),
        ]
        matches = [
            match("a", at_minute(0), bot_picks),
            match("c", None, invalid_picks),
            match("c", None, invalid_picks),
            ("b", None, None),
        ]
        assert run(
            "match_quality_report", matches=matches, champions=[champion("Archer")]
        ) == [
            ("negative_counter", 1, 3, "c"),
            ("no_picks", 1, 3, "b"),
            ("no_time", 2, 3, "b"),
            *((rule, 1, 3, "c") for rule in ("no_winner", "not_ten", "null_field")),
            *((rule, 1, 3, "c") for rule in ("repeated_player", "unknown_champion")),
        ]

    def test_undated_matches_sort_oldest_and_invalid_matches_count_toward_limit(
        self, run
    ):
        dated = make_matches(
            make_pick(role=None), [make_pick(role=""), make_pick()], *[make_pick()] * 47
        )
        undated = [match(match_id, None, [make_pick()]) for match_id in "yz"]
        actual = run(
            "history_from_matches", "match_id", "role", matches=dated + undated
        )
        assert (len(actual), actual[0], actual[-2:]) == (
            49,
            ("m000001", None),
            [("m000048", "TOP"), ("z", "TOP")],
        )

    def test_favorite_roles(self, run):
        roles = {"ana": ["", "TOP", "MIDDLE", "UTILITY", "UTILITY"], "bo": [""]}
        matches = make_matches(
            *(
                make_pick(player, role=role)
                for player in roles
                for role in roles[player]
            )
        )
        assert run("favorite_roles", matches=matches) == [
            ("ana", 1, "UTILITY", 2, 0.4),
            ("ana", 2, "MIDDLE", 1, 0.2),
            ("bo", 1, None, 1, 1),
        ]

    def test_champion_pools(self, run):
        matches = make_matches(
            make_pick(),
            make_pick(champion="Archer "),
            make_pick(role="", win=False),
            make_pick(),
            make_pick(win=None),
        )
        assert run(
            "champion_pools", matches=matches, champions=[champion("Archer")]
        ) == [
            ("ana", "Archer", 3, 2, 0.75, at_minute(3), True),
            ("ana", "Archer ", 1, 1, 0.25, at_minute(1), False),
        ]

    def test_segments_weight_players_by_game_count(self, run):
        matches = make_matches(
            *[make_pick()] * 3,
            make_pick("bo", win=False),
            make_pick("cy", "Stranger", ""),
        )
        assert run(
            "player_segments",
            matches=matches,
            champions=[champion("Archer", attack=3, defense=7, magic=7)],
        ) == [
            (None, None, None, None, None, 1, 1 / 3, 1),
            ("TOP", "defense", "low", "high", "high", 2, 2 / 3, 0.75),
        ]

    def test_equal_means_share_a_percentile(self, run):
        matches = make_matches(
            make_pick(kills=1),
            make_pick(kills=5),
            make_pick("bo", kills=3),
            make_pick("cy", kills=2),
            make_pick("di", role=""),
        )
        assert run(
            "player_percentiles",
            "player_id",
            "main_role",
            "peers",
            "kills_pct",
            matches=matches,
        ) == [
            ("ana", "TOP", 3, 0.5),
            ("bo", "TOP", 3, 0.5),
            ("cy", "TOP", 3, 0),
            ("di", None, 1, 0),
        ]

    def test_drift(self, run):
        recent_picks = [make_pick(kills=None), *[make_pick(champion="Witch")] * 49]
        matches = make_matches(
            make_pick(role=""),
            make_pick(role="UTILITY"),
            *recent_picks,
            make_pick("bo"),
        )
        champions = [champion("Archer"), champion("Witch", attack=2, magic=9)]
        actual = run("profile_drift", matches=matches, champions=champions)
        assert actual == [("ana", 49, 2, "TOP", "UTILITY", 1, 5)]

    def test_learning_curves(self, run):
        tied_matches = [
            match("b", at_minute(-1), [make_pick()]),
            match("a", at_minute(-1), [make_pick(win=None), make_pick()]),
            match("c", None, [make_pick()]),
        ]
        matches = tied_matches + make_matches(
            *[make_pick(win=False)] * 3,
            make_pick(),
            make_pick("BOT"),
            make_pick("bo", "Stranger"),
        )
        assert run(
            "learning_curves", matches=matches, champions=[champion("Archer")]
        ) == [
            (None, "1", 1, 1, 1),
            (5, "1", 1, 1, 0),
            (5, "2-5", 4, 1, 0.25),
            (5, "6-20", 1, 1, 1),
        ]


class TestChampions:
    def test_rollup_distinguishes_subtotals_from_null_roles(self, run):
        matches = make_matches(
            [
                make_pick(),
                make_pick(role="", win=None),
                make_pick(None, role=""),
                make_pick("bo", champion=None),
            ]
        )
        actual = run("meta_rollup", matches=matches * 2)
        assert len(actual) == 12
        assert actual[-4:] == [
            (5, None, None, None, 2, 1, 0.5),
            (5, None, "TOP", None, 1, 1, 1),
            (6, None, None, "Archer", 3, 1, 2 / 3),
            (7, None, None, None, 3, 1, 2 / 3),
        ]

    def test_performance_uses_ratios_of_sums(self, run):
        first_lineup = [
            make_pick(kills=3, deaths=0),
            make_pick(champion="Witch", kills=5),
            make_pick(kills=9, visionScore=-1),
        ]
        matches = make_matches(
            first_lineup,
            make_pick(kills=0, deaths=0),
            make_pick(champion="Yeti", kills=0),
            gameDuration=120,
        )
        columns = ["champion", "games", "kda", "gold_per_min", "kill_participation"]
        assert run("champion_performance", *columns, matches=matches) == [
            ("Archer", 2, 5, 5, 5 / 8),
            ("Witch", 1, 6, 5, 6 / 8),
            ("Yeti", 1, 1, 5, None),
        ]

    def test_role_agreement(self, run):
        matches = make_matches(
            [
                *[make_pick()] * 3,
                make_pick(individualPosition=None),
                make_pick(role=""),
                make_pick(role=None),
            ]
        )
        assert run("role_agreement", matches=matches) == [
            ("RANKED", None, None, 1, 0.5, False),
            ("RANKED", None, "", 1, 0.5, False),
            ("RANKED", "TOP", None, 1, 0.25, False),
            ("RANKED", "TOP", "TOP", 3, 0.75, True),
        ]

    def test_observed_lanes(self, run):
        matches = make_matches(
            [
                make_pick(),
                make_pick(role="MIDDLE"),
                make_pick(role=""),
                make_pick(champion="Witch"),
            ]
        )
        champions = [
            champion("Archer", lane="Mid"),
            champion("Witch", lane=None),
            champion("Yeti"),
        ]
        matches += make_matches(make_pick(), start=5, gameMode="CASUAL")
        assert run("observed_lanes", matches=matches, champions=champions) == [
            ("Archer", "Mid", 2, "MIDDLE", 0.5, False),
            ("Witch", None, 1, "TOP", 1, None),
            ("Yeti", "TOP", 0, None, None, None),
        ]

    def test_tag_meta_deduplicates_tags(self, run):
        champions = [
            champion("Archer", tags="a,\ta ,,B"),
            champion("Witch", tags="a"),
            champion("Yeti", tags=None),
        ]
        matches = make_matches(
            [
                make_pick(),
                make_pick(champion="Witch", win=None),
                make_pick(champion="Yeti"),
            ]
        )
        assert run("tag_meta", matches=matches, champions=champions) == [
            ("B", "TOP", 1, 1, 1),
            ("a", "TOP", 2, 2, 0.5),
        ]

    def test_lane_matchups_exclude_ambiguous_pairings(self, run):
        ambiguous_lineups = [
            make_head_to_head_picks("A", "A"),
            make_head_to_head_picks("A", "B", ""),
            [*make_head_to_head_picks("A", "B"), make_pick()],
            [make_pick(champion="A"), make_pick(win=None)],
        ]
        actual = run(
            "lane_matchups",
            matches=make_matches(
                *[make_head_to_head_picks("A", "B")] * 3,
                make_head_to_head_picks("B", "A"),
                *ambiguous_lineups,
            ),
        )
        assert actual == [("TOP", "A", "B", 4, 3, 0.75), ("TOP", "B", "A", 4, 1, 0.25)]

    def test_duo_synergy(self, run):
        winning_team_picks = [
            *[make_pick(champion="B")] * 2,
            make_pick(champion="A", win=None, teamId=100),
            make_pick(champion=None),
        ]
        other_picks = [
            make_pick(champion="A", win=False),
            make_pick(champion="C", teamId=None),
            make_pick(champion="D", teamId=None),
        ]
        assert run(
            "duo_synergy", matches=make_matches(winning_team_picks + other_picks)
        ) == [("A", "B", 1, 1, 0.75)]

    def test_team_styles(self, run):
        champions = [
            champion("A"),
            champion("D", attack=None),
            champion("N", attack=None, defense=None, magic=None),
        ]
        teams = [("AAADD", True), ("DDAAA", False), ("AAAAN", True), ("AAAA", True)]
        matches = make_matches(
            *(
                [make_pick(champion=name, win=won) for name in names]
                for names, won in teams
            )
        )
        assert run("team_style_win_rates", matches=matches, champions=champions) == [
            (3, 2, 0, 2, 0.5)
        ]

    def test_coplay(self, run):
        assert run(
            "champion_coplay", matches=pools(p="ACC", q="AB", r="A", s="A", t="D")
        ) == [
            ("A", 1, "B", 1, 0.5),
            ("A", 2, "C", 1, 0.5),
            ("B", 1, "A", 1, 0.5),
            ("C", 1, "A", 1, 0.5),
        ]

    def test_coplay_recommendations_sum_similarity_scores(self, run):
        assert run(
            "recommend_by_coplay", matches=pools(p="AC", q="AB", r="A", s="BC")
        ) == [
            ("p", 1, "B", approx(1 / sqrt(6) + 0.5), 2),
            ("q", 1, "C", approx(1 / sqrt(6) + 0.5), 2),
            ("r", 1, "B", approx(1 / sqrt(6)), 1),
            ("r", 2, "C", approx(1 / sqrt(6)), 1),
            ("s", 1, "A", approx(2 / sqrt(6)), 2),
        ]

    def test_association_rules_require_min_support_of_five_players(self, run):
        matches = pools(
            **{
                f"p{index}": names
                for index, names in enumerate([*["ABCD"] * 4, "ABCC", *["A"] * 5])
            }
        )
        actual = run("pool_rules", matches=matches)
        assert len(actual) == 9
        assert {
            ("A", None, "B", 5, 0.5, 1),
            ("A", "B", "C", 5, 1, 2),
            ("B", "C", "A", 5, 1, 1),
        } < set(actual)


class TestRecommendations:
    """Ana has played Archer. Golem is the most similar candidate, Yeti is dissimilar but popular, and Rogue ties with Witch."""

    CHAMPIONS = [
        champion("Archer"),
        champion("Twin"),
        champion("Golem", attack=6, tags=" a, b ,,a"),
        champion("Witch", attack=8),
        champion("Rogue", attack=8),
        champion("Yeti", attack=0, tags=None),
    ]
    EVEN = [
        make_picks_with_wins(name, 200, 100)
        for name in ("Archer", "Golem", "Witch", "Rogue")
    ]
    META = dump(make_matches(make_picks_with_wins("Yeti", 300, 150), *EVEN))
    PLAYED = make_matches(make_pick(), make_pick(champion="Stranger"))

    @pytest.fixture
    def advise(self, run):
        def run_query(
            name: str, *columns: str, more: list = (), **tables: list
        ) -> list[tuple]:
            matches = [*self.PLAYED, *more]
            return run(
                name,
                *columns,
                matches=matches,
                match_lines=self.META,
                champions=self.CHAMPIONS,
                **tables,
            )

        return run_query

    def test_cards(self, advise):
        assert advise("recommendation_cards") == [
            ("ana", 1, 3, "Golem", None, 3, "a|b|a"),
            ("ana", 2, 3, "Yeti", None, 0, ""),
            ("ana", 3, 3, "Rogue", None, 1, "Scout"),
        ]

    def test_fallback_covers_active_accounts_and_players_without_accounts(self, advise):
        accounts = [
            ("new", "New", "EU", at_minute(0)),
            ("gone", "Gone", "EU", at_minute(0)),
            ("gone", None, None, at_minute(1)),
        ]
        jungle_matches = make_matches(
            *(make_pick("bo", name, "JUNGLE") for name in ("Yeti", "Golem", "Archer")),
            start=5,
        )
        columns = ["player_id", "rank", "champion", "source"]
        assert advise(
            "recommend_with_fallback", *columns, more=jungle_matches, accounts=accounts
        ) == [
            *(
                ("ana", rank, name, "personal")
                for rank, name in enumerate(["Golem", "Yeti", "Rogue"], 1)
            ),
            *(
                ("bo", rank, name, "tier_list")
                for rank, name in enumerate(["Rogue", "Witch"], 1)
            ),
            *(
                ("new", rank, name, "tier_list")
                for rank, name in enumerate(["Yeti", "Archer", "Golem"], 1)
            ),
        ]

    def test_bans_only_opponents_with_matchup_win_rate_above_half(self, advise):
        losses_and_wins = {
            "Yeti": (2, 1),
            "Golem": (2, 1),
            "Witch": (9, 9),
            "Rogue": (9, 10),
        }
        matchups = []
        for opponent, (losses, wins) in losses_and_wins.items():
            matchups += [make_head_to_head_picks(opponent, "Archer")] * losses + [
                make_head_to_head_picks("Archer", opponent)
            ] * wins
        actual = advise(
            "recommend_bans",
            "player_id",
            "rank",
            "ban",
            "duels",
            more=make_matches(*matchups, start=5),
        )
        assert [row for row in actual if row[0] == "ana"] == [
            ("ana", 1, "Golem", 3),
            ("ana", 2, "Yeti", 3),
        ]

    def test_reasons_break_distance_ties_by_game_count(self, advise):
        extra_matches = make_matches(*[make_pick(champion="Twin")] * 2, start=5)
        actual = advise(
            "recommendation_reasons",
            "rank",
            "familiar_champion",
            "familiar_games",
            "distance",
            more=extra_matches,
        )
        assert actual == [(1, "Twin", 2, 1), (2, "Twin", 2, 5), (3, "Twin", 2, 3)]

    def test_outcomes(self, advise):
        holdout_picks = [
            make_pick(champion="Yeti"),
            make_pick(champion="Witch", win=False),
            make_pick(),
            make_pick(win=None),
            make_pick("bo", "Yeti"),
        ]
        assert advise(
            "recommendation_outcomes",
            more=make_matches(*holdout_picks, start=MINUTES_AFTER_CUTOFF),
        ) == [
            ("familiar", 1, 2, 0.5),
            ("other_new", 1, 1, 0),
            ("recommended", 1, 1, 1),
        ]

    def test_weight_sensitivity(self, advise):
        assert advise("weight_sensitivity") == [
            ("default", 1, 3, 0, 3, 3),
            ("no_difficulty_fit", 1, 3, 0, 3, 3),
            ("no_popularity", 1, 3, 0, 2, 3),
            ("no_similarity", 1, 3, 1, 3, 3),
            ("no_win_rate", 1, 3, 0, 3, 3),
        ]

    def test_exposure(self, advise):
        assert advise("recommendation_exposure") == [
            ("Archer", 0, 0, 0, 0, 0.5),
            ("Golem", 1, 1, 1, 1 / 3, 0),
            ("Rogue", 1, 1, 0, 1 / 3, 0),
            ("Twin", 0, 0, 0, 0, 0),
            ("Witch", 0, 0, 0, 0, 0),
            ("Yeti", 1, 1, 0, 1 / 3, 0),
        ]

    def test_backtest_evaluates_only_players_with_new_champions(self, advise):
        extra_matches = make_matches(make_pick("bo"), start=5) + make_matches(
            make_pick(champion="Yeti"), make_pick("bo"), start=MINUTES_AFTER_CUTOFF
        )
        assert advise("recommendation_backtest", more=extra_matches) == [
            ("hybrid", 1, 1, 0, 0, 0),
            *(("hybrid", k, 1, 1, 1, 0.5) for k in (2, 3)),
            *(("popular", k, 1, 1, 1, 1) for k in (1, 2, 3)),
        ]

    def test_replay_uses_only_matches_started_before_request(self, advise):
        lookups = [(minute, at_minute(minute), "Ana#EU") for minute in (0, 5, 6)]
        tables = {"lookups": lookups, "accounts": [("ana", "Ana", "EU", at_minute(0))]}
        extra_matches = make_matches(make_pick(champion="Golem"), start=5)
        assert advise(
            "replay_lookups",
            "request_id",
            "rank",
            "history_games",
            "champion",
            more=extra_matches,
            **tables,
        ) == [
            *(
                (5, rank, 2, name)
                for rank, name in enumerate(["Golem", "Yeti", "Rogue"], 1)
            ),
            *(
                (6, rank, 3, name)
                for rank, name in enumerate(["Rogue", "Witch", "Yeti"], 1)
            ),
        ]
