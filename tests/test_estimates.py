"""Tests that approximate queries stay within tolerance of exact, brute-force results."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from pickwise.operators import meta, neighbors, sketches
from pickwise.plans import champions, dump, players
from pickwise.rules import COUNTERS, FEATURES
from pickwise.sources.tables import Tables
from tests.support.builders import make_df
from tests.support.compare import collect_as_dict, rows, stated

POINTS_SCHEMA = (
    "player_id string, attack double, defense double, magic double, difficulty double"
)
POOLS_SCHEMA = "player_id string, pool array<string>"


def assert_near_neighbors(actual: pd.DataFrame, points: pd.DataFrame):
    coordinates = points.to_numpy()
    fifth_nearest_distances = [
        np.partition(np.linalg.norm(coordinates - point, axis=1), 5)[5]
        for point in coordinates
    ]
    deltas = (
        points.loc[actual["player_id"]].to_numpy()
        - points.loc[actual["neighbor_id"]].to_numpy()
    )
    np.testing.assert_allclose(
        actual["distance"], np.linalg.norm(deltas, axis=1), atol=1e-12
    )
    assert (
        len(actual)
        == len(actual.drop_duplicates(["player_id", "neighbor_id"]))
        == 5 * len(points)
    )
    assert (actual["player_id"] != actual["neighbor_id"]).all()
    assert (
        actual.sort_values("rank")
        .groupby("player_id")["distance"]
        .is_monotonic_increasing.all()
    )
    assert (
        actual["distance"]
        <= actual["player_id"].map(pd.Series(fifth_nearest_distances, points.index))
        + 1e-9
    ).mean() >= 0.9


def assert_near_optimal_pool_matches(actual: pd.DataFrame, pools: dict[str, set]):
    pools = {player: pool for player, pool in pools.items() if len(pool) >= 5}
    max_jaccard = dict.fromkeys(pools, 0.0)
    for first, second in combinations(pools, 2):
        jaccard = len(pools[first] & pools[second]) / len(pools[first] | pools[second])
        max_jaccard[first], max_jaccard[second] = max(max_jaccard[first], jaccard), max(
            max_jaccard[second], jaccard
        )
    for player, pool_size, neighbor, shared_count, jaccard in actual.itertuples(
        index=False
    ):
        assert player != neighbor and shared_count > 0
        assert (pool_size, shared_count) == (
            len(pools[player]),
            len(pools[player] & pools[neighbor]),
        )
        assert jaccard == shared_count / len(pools[player] | pools[neighbor])
    assert actual["player_id"].is_unique
    near_optimal_count = (
        actual["overlap"] >= 0.7 * actual["player_id"].map(max_jaccard)
    ).sum()
    assert near_optimal_count >= 0.9 * sum(
        jaccard > 0 for jaccard in max_jaccard.values()
    )


def test_similar_players_on_season_data(spark, season):
    points = (
        stated("player_profiles", season)
        .set_index("player_id")[list(FEATURES)]
        .dropna()
    )
    assert_near_neighbors(
        players.approx_similar_players(spark, season).toPandas(), points
    )


def test_similar_players_with_skewed_profiles(spark):
    coordinates = np.random.default_rng(0).normal(5, 1.5, (6_000, 4))
    coordinates[::3] = 5
    points = pd.DataFrame(coordinates, [f"p{n}" for n in range(len(coordinates))])
    profiles_df = make_df(
        spark, POINTS_SCHEMA, [*points.itertuples(), ("unknown", 5, None, 5, 5)]
    )
    assert_near_neighbors(
        neighbors.find_similar_players(profiles_df).toPandas(), points
    )


def test_similar_players_returns_all_pairs_for_small_input(spark):
    profiles_df = make_df(
        spark,
        POINTS_SCHEMA,
        [("a", 0, 0, 0, 0), ("b", 3, 4, 0, 0), ("c", -30, 0, 0, 0)],
    )
    actual = rows(neighbors.find_similar_players(profiles_df))
    assert len(actual) == 6 and actual[:2] == [("a", 1, "b", 5), ("a", 2, "c", 30)]


def test_similar_pools_on_season_data(spark, season):
    pools = (
        stated("played_items", season)
        .groupby("player_id")["champion"]
        .agg(set)
        .to_dict()
    )
    assert_near_optimal_pool_matches(
        players.approx_pool_twins(spark, season).toPandas(), pools
    )


def test_similar_pools_with_skewed_pools(spark):
    rng = np.random.default_rng(0)
    pools = {f"varied{n}": set(map(str, rng.zipf(1.2, 20) % 170)) for n in range(800)}
    pools |= {f"alike{n}": set("12345") for n in range(400)}
    pools |= {"loner": set("abcde"), "narrow": set("1234")}
    pools_df = make_df(
        spark, POOLS_SCHEMA, [(player, sorted(pool)) for player, pool in pools.items()]
    )
    assert_near_optimal_pool_matches(
        neighbors.find_similar_pools(pools_df).toPandas(), pools
    )


def test_champion_reach_per_patch_and_overall(spark, season):
    picks = stated("flatten_picks", season).dropna(
        subset=["champion", "patch", "player_id"]
    )
    groups = pd.concat([picks, picks.assign(patch="all")]).groupby(
        ["champion", "patch"]
    )["player_id"]
    actual = (
        champions.approx_champion_reach(spark, season)
        .toPandas()
        .set_index(["champion", "patch"])
    )
    assert actual["picks"].to_dict() == groups.size().to_dict()
    assert actual["players"].to_dict() == pytest.approx(
        groups.nunique().to_dict(), rel=0.05, abs=2
    )


def test_reach_sketches_stay_small_at_high_cardinality(spark):
    picks_df = spark.range(600_000).selectExpr(
        "'Archer' AS champion",
        "string(id DIV 300000) AS patch",
        "string(id % 400000) AS player_id",
    )
    sketches_df = sketches.build_reach_sketches(picks_df)
    assert all(len(sketch) < 20_000 for (sketch,) in rows(sketches_df, "sketch"))
    estimates = collect_as_dict(
        sketches.estimate_champion_reach(sketches_df), "patch", "players"
    )
    assert estimates == pytest.approx(
        {"0": 300_000, "1": 300_000, "all": 400_000}, rel=0.05
    )


def test_quantiles_are_observed_values_within_rank_error(spark, season):
    picks = stated("flatten_picks", season).fillna({"role": "none"})
    groups = (
        picks.melt("role", list(COUNTERS), "stat")
        .dropna()
        .groupby(["role", "stat"])["value"]
    )
    actual = champions.approx_stat_quantiles(spark, season).fillna("none").collect()
    assert len(actual) == groups.ngroups
    for role, stat, count, *estimates in actual:
        values = groups.get_group((role, stat)).to_numpy()
        assert count == len(values) and set(estimates) <= set(values)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            assert (values < estimate).sum() <= (quantile + 0.002) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * count - 1


def test_hot_handles_on_season_data(spark, season):
    counts = pd.read_parquet(f"{season}/lookups.parquet")["handle"].value_counts()
    actual = collect_as_dict(
        players.approx_hot_handles(spark, season), "handle", "requests"
    )
    frequencies = counts / counts.sum()
    assert (
        set(counts.index[frequencies >= 0.005])
        <= set(actual)
        <= set(counts.index[frequencies >= 0.004])
    )
    assert actual == counts[list(actual)].to_dict()


def test_hot_handles_when_cardinality_exceeds_sketch_capacity(spark):
    handle_expr = "CASE WHEN id % 200 = 0 THEN '' WHEN id % 270 = 1 THEN 'warm' ELSE string(id) END AS handle"
    actual = collect_as_dict(
        sketches.find_hot_handles(spark.range(400_000).selectExpr(handle_expr)),
        "handle",
        "requests",
    )
    assert actual == {"": pytest.approx(2_000, abs=400)}


def test_sampled_meta_is_within_tolerance_and_independent_of_partitioning(
    spark, season
):
    sampled_df = dump.sampled_meta(spark, season)
    assert rows(sampled_df) == rows(
        meta.build_sampled_meta(
            Tables(spark, season).read("match_lines").repartition(5)
        )
    )
    joined = stated("item_role_stats", season).merge(
        sampled_df.toPandas(), "left", ["champion", "role"]
    )
    assert not (joined["sampled_games"] > joined["games"]).any()
    large_groups = joined[joined["games"] > 100]
    assert len(large_groups) > 10
    assert (
        abs(large_groups["est_games"] - large_groups["games"])
        <= 20 * large_groups["games"] ** 0.5
    ).all()
    assert (
        abs(large_groups["win_rate_x"] - large_groups["win_rate_y"])
        <= 3 / large_groups["sampled_games"] ** 0.5
    ).all()
