"""Tests for the recommender and its reports, using a single worked example."""

import json

import pytest

from pickwise.operators import profiles, recommender, reports
from pickwise.operators.spelling import normalize_champion_names
from pickwise.rules import FEATURES, PERFORMANCE_COUNTERS, Weights
from pickwise.sources import files, schemas
from tests.support.builders import champion, make_df
from tests.support.compare import collect_as_dict, rows

CATALOG = [
    champion("Archer", 8, 2, 2, 6),
    champion("Witch", 2, 4, 10, 8),
    champion("Star Drake", 2, 3, 8, 7),
    champion("Ranger", 7, 3, 4, 6),
    champion("Golem", 3, 9, 4, 3),
    champion("Rogue", 6, 3, 7, 7),
    champion("Blank", 0, 0, 0, 0),
]
# Bo's only champion is missing from the catalog, and Cy's role is null.
HISTORY = [
    ("ana", "Archer", "BOTTOM", 15, 14, 6),
    ("ana", "Archer", "BOTTOM", 4, 3, 10),
    ("ana", "StarDrake", "BOTTOM", 1, 0, 4),
    ("ana", "Witch", "JUNGLE", 2, 9, 20),
    ("ana", "Witch", "JUNGLE", 0, 0, 0),
    ("ana", "Archer", None, 6, 2, 5),
    ("bo", "Ghost", "BOTTOM", 1, 1, 1),
    ("cy", "Archer", None, 1, 1, 1),
]
META = [
    ("Ranger", "BOTTOM", 0.5, 2000),
    ("Ranger", "JUNGLE", 0.48, 500),
    ("Golem", "JUNGLE", 0.51, 1000),
    ("Rogue", "JUNGLE", 61 / 101, 101),
    ("Blank", "BOTTOM", 0.5, 200),
    ("Ghost", "BOTTOM", 0.5, 8000),
    ("Archer", "BOTTOM", 0.52, 5000),
    ("Golem", "TOP", 0.55, 9000),
    ("Golem", None, 0.55, 9000),
]


@pytest.fixture(scope="module")
def champions(spark):
    return make_df(spark, "champions", CATALOG)


@pytest.fixture(scope="module")
def history(spark):
    schema = "player_id string, champion string, role string, kills int, assists int, vision int"
    return make_df(spark, schema, HISTORY)


@pytest.fixture(scope="module")
def players(history, champions):
    return profiles.build_profiles(history, champions)


@pytest.fixture(scope="module")
def offers(spark, champions):
    return recommender.build_offers(make_df(spark, schemas.META, META), champions)


def test_unmatched_champions_are_excluded_from_features_but_not_performance(players):
    assert rows(
        profiles.round_profiles(players), "player_id", *FEATURES, *PERFORMANCE_COUNTERS
    )[:2] == [
        ("ana", 5.6, 2.8, 5.2, 6.8, 4.7, 4.7, 7.5),
        ("bo", None, None, None, None, 1, 1, 1),
    ]


def test_name_normalization_includes_unmatched_champion_in_profile(history, champions):
    normalized_df = profiles.build_profiles(
        normalize_champion_names(history, champions), champions
    ).filter("player_id = 'ana'")
    assert rows(profiles.round_profiles(normalized_df), *FEATURES) == [
        (5, 2.83, 5.67, 6.83)
    ]


def test_favorite_roles_break_ties_by_name_and_allow_null(spark):
    roles_by_player = {"tied": ["TOP", None, "JUNGLE"], "roamer": [None, "TOP", None]}
    history = [
        (player, "Archer", role)
        for player, roles in roles_by_player.items()
        for role in roles
    ]
    summaries_df = profiles.summarize_history(
        make_df(spark, "player_id string, champion string, role string", history)
    )
    assert collect_as_dict(summaries_df, "player_id", "roles") == {
        "tied": ["JUNGLE", "TOP"],
        "roamer": [None, "TOP"],
    }


def test_ranks_only_unplayed_catalog_champions_in_favorite_roles(players, offers):
    ranked_df = recommender.recommend(players, offers, count=9)
    assert rows(
        ranked_df.selectExpr("player_id", "rank", "champion", "role", "round(score, 4)")
    ) == [
        ("ana", 1, "Ranger", "BOTTOM", 1.1846),
        ("ana", 2, "Ranger", "JUNGLE", 1.0381),
        ("ana", 3, "Golem", "JUNGLE", 1.0023),
        ("ana", 4, "Rogue", "JUNGLE", 0.9417),
        ("ana", 5, "Blank", "BOTTOM", 0.7968),
    ]


def test_distinct_champions_deduplicates_across_roles(players, offers):
    ranked_df = recommender.recommend(players, offers, distinct_champions=True)
    assert collect_as_dict(ranked_df, "rank", "champion") == {
        1: "Ranger",
        2: "Golem",
        3: "Rogue",
    }


def test_score_ties_are_broken_by_champion_name(players, offers):
    ranked_df = recommender.recommend(
        players, offers, count=4, weights=Weights(0, 1, 0, 0)
    )
    assert collect_as_dict(ranked_df, "rank", "champion") == {
        1: "Rogue",
        2: "Golem",
        3: "Blank",
        4: "Ranger",
    }


def test_json_reports_preserve_order_nulls_and_empty_lists(
    spark, players, offers, champions, tmp_path
):
    aliases_df = make_df(
        spark, "alias string, icon string, splash string", [("Golem", "icon", "splash")]
    )
    requests = [
        (1, "Ana", "EU", "ana", "ok"),
        (2, "Cy", "", "cy", "ok"),
        (3, "Di", "EU", "di", "ok"),
    ]
    schema = (
        "request_id bigint, name string, tag string, player_id string, status string"
    )
    resolved_df = make_df(
        spark, schema, [*requests, (4, None, None, None, "bad_handle")]
    )
    formatted_df = reports.format_recommendations(
        recommender.recommend(players, offers), champions, aliases_df
    )
    served_df = reports.join_requests_to_reports(
        resolved_df, reports.build_player_reports(players, formatted_df)
    )
    files.write_reports(served_df, str(tmp_path))

    written_reports = [
        json.loads(line)
        for path in tmp_path.glob("*.json")
        for line in path.read_text().splitlines()
    ]
    ana, cy = sorted(written_reports, key=lambda report: report["request_id"])
    recommendations = [
        (entry["champion"], entry["score"], entry["icon"])
        for entry in ana["recommendations"]
    ]
    assert recommendations == [
        ("Ranger", 1.1846, None),
        ("Ranger", 1.0381, None),
        ("Golem", 1.0023, "icon"),
    ]
    assert (ana["roles"], cy["roles"], cy["recommendations"]) == (
        ["BOTTOM", "JUNGLE"],
        [None],
        [],
    )
    unserved_df = reports.find_unserved_requests(resolved_df, players)
    assert collect_as_dict(unserved_df, "request_id", "reason") == {
        3: "empty_history",
        4: "bad_handle",
    }
