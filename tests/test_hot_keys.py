"""Tests that operators return exact results and keep partitions balanced under key skew."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from pickwise.functions.scoring import weighted_score_sql
from pickwise.operators import (
    accounts,
    graphs,
    history,
    joins,
    ordered,
    players,
    recommender,
)
from pickwise.operators.joins import HotKeys
from pickwise.operators.relational import top_n_per_group
from pickwise.rules import FEATURES
from tests.support.builders import at_minute, champion, make_df, match, make_pick
from tests.support.compare import collect_as_dict, rows

pytestmark = pytest.mark.usefixtures("plain_shuffles")

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0 and a sixth have a null key."""
    key_sql = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id END AS key"
    return spark.range(ROW_COUNT).selectExpr("id", key_sql)


def largest_task_share(df, partition_col=None):
    sizes = [
        size
        for _, size in df.groupBy(partition_col or spark_partition_id())
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.range(0, ROW_COUNT, 5).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS label"
    )
    salted_df = HotKeys(skewed, ["key"]).join(skewed, lookup_df, how)
    plain_df = skewed.join(lookup_df, "key", how)
    assert rows(salted_df) == rows(plain_df)
    assert largest_task_share(salted_df) < 0.3 < largest_task_share(plain_df)


def test_is_broadcastable_checks_row_count_and_byte_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    assert joins.is_broadcastable(spark.range(100)) and not joins.is_broadcastable(
        spark.range(101)
    )
    assert not joins.is_broadcastable(
        spark.range(1).selectExpr("array_repeat('wide', 10000)")
    )


def test_prefilter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    df = spark.range(ROW_COUNT)
    keys_df = spark.range(0, ROW_COUNT, 60)
    monkeypatch.setattr(joins, "FILTER_WORDS", 1_000)
    assert 1_000 <= joins.prefilter(df, keys_df, "id").count() < 1_000 + ROW_COUNT / 300
    monkeypatch.setattr(joins, "FILTER_WORDS", 16)
    assert joins.prefilter(df, keys_df, "id").filter("id % 60 = 0").count() == 1_000


@pytest.mark.parametrize(
    "shared", [["player_id"], ["match_id"], ["player_id", "match_id"]]
)
def test_recent_slots_stay_balanced_with_skewed_player_or_match_keys(spark, shared):
    id_exprs = {"player_id": "'p' || id", "match_id": "'m' || id"}
    columns = [
        f"if(id % 3 = 0 AND {name in shared}, 'hot', {sql}) AS {name}"
        for name, sql in id_exprs.items()
    ]
    index_df = spark.range(ROW_COUNT).selectExpr(
        *columns, "TIMESTAMP_NTZ '2025-05-05' AS match_ts"
    )
    matches_df = make_df(
        spark,
        "matches",
        [match("hot", at_minute(0), [make_pick("hot"), make_pick("p3")])] * 2,
    )
    slots_df = history.build_recent_slots(index_df, matches_df)
    expected_hot_rows = {
        ("player_id",): 50,
        ("match_id",): ROW_COUNT / 3,
        ("player_id", "match_id"): 1,
    }[tuple(shared)]
    assert slots_df.count() == ROW_COUNT * 2 / 3 + expected_hot_rows
    assert history.to_history(slots_df).count() == ("match_id" in shared)
    assert largest_task_share(slots_df) < 0.25


def test_running_total_is_exact_when_hot_key_spans_range_partitions(skewed):
    assert (
        largest_task_share(
            ordered.partition_by_range(skewed, ["key", "id"]), "range_id"
        )
        < 0.2
    )
    totals = rows(
        ordered.running_total(skewed, ["key"], ["id"], "id"),
        "key",
        "id",
        "running_total",
    )
    assert len(totals) == ROW_COUNT
    for _, key_rows in groupby(totals, key=lambda row: row[0]):
        _, amounts, running_totals = zip(*key_rows)
        assert list(running_totals) == list(accumulate(amounts))


def test_positions_are_contiguous_across_range_partitions(skewed):
    assert (
        ordered.with_position(skewed.repartition(5), ["id"])
        .filter("position = id")
        .count()
        == ROW_COUNT
    )


def test_shortlist_prunes_candidates_and_preserves_top_n_with_ties(spark):
    features = [f"pmod(hash(id, '{name}'), 11) AS {name}" for name in FEATURES]
    catalog_df = spark.range(100).selectExpr("id", "'c' || id AS champion", *features)
    roles_sql = "array('TOP', 'JUNGLE')"
    games_sql = "9000 DIV (id DIV 2 + 1) AS games"
    meta_df = catalog_df.selectExpr(
        "champion", f"explode({roles_sql}) AS role", "0.5D AS win_rate", games_sql
    )
    # The first player has played every popular champion, so none is left to set a pruning threshold.
    pool_sql = "transform(sequence(0, if(id = 0, 49, id % 4)), number -> 'c' || number) AS pool"
    profiles_df = spark.range(100).selectExpr(
        "id AS player_id", f"{roles_sql} AS roles", pool_sql, *features
    )
    offers_df = recommender.build_offers(meta_df, catalog_df)
    all_candidates_df = recommender.score_candidates(profiles_df, offers_df)
    score_exprs = {
        "usual": weighted_score_sql(),
        "popular": "games",
        "rare": "-games",
        "similar": "similarity",
    }
    shortlist_df = recommender.shortlist_candidates(profiles_df, offers_df, score_exprs)
    assert (
        shortlist_df.filter("setting IN ('usual', 'popular')").count()
        < 3_000
        < 19_000
        < all_candidates_df.count()
    )

    def collect_top_n(candidates_df):
        ranked_df = top_n_per_group(
            candidates_df, ["player_id"], [desc("score"), "champion", "role"], 3
        )
        return rows(ranked_df, "player_id", "rank", "champion", "role", "score")

    for name, sql in score_exprs.items():
        assert collect_top_n(
            shortlist_df.filter(col("setting") == name)
        ) == collect_top_n(all_candidates_df.withColumn("score", expr(sql)))


def test_name_periods_merge_across_range_partitions(spark):
    names = ["a"] * 900 + ["b", "a"] * 50 + ["a"] * 700 + ["c"]
    schema = "player_id string, match_id string, match_ts timestamp_ntz, seat int, player_name string"
    picks_df = make_df(
        spark,
        schema,
        [
            ("BOT", f"m{n:04}", at_minute(n // 7), 0, name)
            for n, name in enumerate(names)
        ],
    )
    expected = [
        (period, name, len(list(run)))
        for period, (name, run) in enumerate(groupby(names), 1)
    ]
    assert (
        rows(accounts.build_name_periods(picks_df), "period", "player_name", "games")
        == expected
    )


def test_rolling_form_window_spans_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ordered, "BLOCK_ROWS", 64)
    kills = [Random(n).randrange(20) for n in range(300)]
    pick_rows = [
        ("BOT", f"m{n:03}", at_minute(0), 0, "Archer", True, count)
        for n, count in enumerate(kills)
    ]
    base_schema = "player_id string, match_id string, match_ts timestamp_ntz, seat int, champion string"
    picks_df = make_df(spark, f"{base_schema}, win boolean, kills int", pick_rows)
    form_df = players.compute_rolling_form(
        picks_df, make_df(spark, "champions", [champion("Archer")])
    )
    windows = [kills[max(n - 50, 0) : n] for n in range(300)]
    expected = [
        (f"m{n:03}", sum(window) / len(window) if window else None)
        for n, window in enumerate(windows)
    ]
    assert rows(form_df, "match_id", "kills") == expected


def test_chain_and_star_graphs_each_form_one_connected_component(spark):
    chain_edges = [(f"c{n:03}", f"c{n + 1:03}") for n in range(199)]
    star_edges = [("hub", f"s{n}") for n in range(99)]
    groups_df = graphs.premade_groups(
        make_df(spark, "a string, b string", chain_edges + star_edges)
    )
    assert rows(groups_df.groupBy("group_id", "group_size").count()) == [
        ("c000", 200, 200),
        ("hub", 100, 100),
    ]


def test_crawl_distance_traverses_chain_and_excludes_bots(spark):
    index_rows = [
        (f"p{n + offset}", f"m{n}", at_minute(0)) for n in range(6) for offset in (0, 1)
    ]
    index_rows += [
        ("BOT", "m0", at_minute(0)),
        ("BOT", "apart", at_minute(0)),
        ("hermit", "apart", at_minute(0)),
    ]
    requests_df = make_df(
        spark, "player_id string, requests bigint", [("BOT", 9), ("p1", 2), ("p4", 2)]
    )
    distances_df = graphs.crawl_distance(
        make_df(spark, "match_index", index_rows), requests_df
    )
    assert collect_as_dict(distances_df, "player_id", "hops") == {"hermit": None} | {
        f"p{n}": abs(n - 1) for n in range(7)
    }
