"""Co-occurrence analysis of champion pools: item-to-item similarity, recommendations and association rules.

`pools` always has one row per player, with a sorted array `pool` whose size is at most the history length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from pickwise.functions.scoring import quantize_score_sql
from pickwise.operators.joins import join_lookup
from pickwise.operators.relational import (
    exprs,
    explode_member_pairs,
    repartition_for_fanout,
    top_n_per_group,
)
from pickwise.rules import RECOMMENDATIONS
from pickwise.sources.scratch import materialize

NEIGHBOR_COUNT = 10


def find_champion_neighbors(pools: DataFrame, top_n: int = NEIGHBOR_COUNT) -> DataFrame:
    """Return each champion's `top_n` nearest neighbors by cosine similarity of their player sets."""
    cooccurrences = _count_cooccurrences(pools)
    player_counts = cooccurrences.filter("first = second").select("first", "players")
    similarities = (
        _symmetrize_pairs(cooccurrences, "champion", "neighbor")
        .join(player_counts.toDF("champion", "audience"), "champion")
        .join(player_counts.toDF("neighbor", "neighbor_audience"), "neighbor")
        .selectExpr(
            "*", "players / sqrt(double(audience) * neighbor_audience) AS similarity"
        )
    )
    sort_keys = [expr(quantize_score_sql("similarity")).desc(), "neighbor"]
    return top_n_per_group(similarities, ["champion"], sort_keys, top_n).selectExpr(
        "champion", "rank", "neighbor", "players AS shared_players", "similarity"
    )


def recommend_by_coplay(
    pools: DataFrame, neighbors: DataFrame, top_n: int = RECOMMENDATIONS
) -> DataFrame:
    """Return each player's `top_n` unplayed champions, ranked by total similarity to their pool."""
    played = repartition_for_fanout(pools, ["player_id"]).selectExpr(
        "player_id", "pool", "explode(pool) AS champion"
    )
    scores = (
        join_lookup(played, neighbors, ["champion"])
        .filter("NOT array_contains(pool, neighbor)")
        .groupBy("player_id", "neighbor")
        .agg(*exprs("sum(similarity) AS score", "int(count(*)) AS sources"))
    )
    sort_keys = [expr(quantize_score_sql("score")).desc(), "neighbor"]
    return top_n_per_group(scores, ["player_id"], sort_keys, top_n).selectExpr(
        "player_id", "rank", "neighbor AS champion", "score", "sources"
    )


def pool_rules(
    pools: DataFrame, min_players: int = 5, min_percent: int = 1
) -> DataFrame:
    """Mine association rules with one or two antecedent champions and one consequent, with confidence and lift.

    Frequent itemsets are mined level by level, up to size three. FP-growth has no size limit and would
    enumerate every subset of a large pool that many players share.
    """
    pools = materialize(pools.select("pool"), "pools")
    total_players = pools.count()
    is_frequent = (
        f"players >= {min_players} AND players * 100 >= {total_players * min_percent}"
    )
    singles_and_pairs = _count_cooccurrences(pools).filter(is_frequent)
    triples = _count_triples(pools, singles_and_pairs.filter("first < second")).filter(
        is_frequent
    )
    rules = _symmetrize_pairs(
        singles_and_pairs, "if_first", "then_champion"
    ).selectExpr("if_first", "if_first AS if_second", "then_champion", "players")
    triple_rules_sql = (
        "stack(3, first, second, third, first, third, second, second, third, first)"
    )
    rules = rules.union(triples.selectExpr(triple_rules_sql, "players"))
    player_counts = singles_and_pairs.filter("first = second").select(
        "first", "players"
    )
    return (
        rules.join(
            singles_and_pairs.toDF("if_first", "if_second", "if_players"),
            ["if_first", "if_second"],
        )
        .join(player_counts.toDF("then_champion", "then_players"), "then_champion")
        .selectExpr(
            "if_first",
            "nullif(if_second, if_first) AS if_second",
            "then_champion",
            "players",
            "players / if_players AS confidence",
            f"players / if_players * {total_players} / then_players AS lift",
        )
    )


def _count_distinct_pools(pools: DataFrame) -> DataFrame:
    """Count `players` per distinct pool, so that a common pool is exploded only once."""
    pool_counts = pools.groupBy("pool").agg(count("*").alias("players"))
    return repartition_for_fanout(pool_counts, pool_counts.columns)


def _count_cooccurrences(pools: DataFrame) -> DataFrame:
    """Materialize the `players` count per champion pair `first <= second`. Self-pairs hold per-champion totals."""
    grouped_pairs = explode_member_pairs(_count_distinct_pools(pools), "pool").groupBy(
        "first", "second"
    )
    return materialize(
        grouped_pairs.agg(F.sum("players").alias("players")), "audience-overlaps"
    )


def _symmetrize_pairs(
    cooccurrences: DataFrame, left_column: str, right_column: str
) -> DataFrame:
    both_directions_sql = (
        f"stack(2, first, second, second, first) AS ({left_column}, {right_column})"
    )
    return cooccurrences.filter("first < second").selectExpr(
        both_directions_sql, "players"
    )


def _count_triples(pools: DataFrame, frequent_pairs: DataFrame) -> DataFrame:
    """Count only the triples that begin with a frequent pair, since no other triple can be frequent."""
    later_members_sql = (
        "slice(members, array_position(members, second) + 1, size(members))"
    )
    pairs = explode_member_pairs(
        _count_distinct_pools(pools).selectExpr("*", "pool AS members"), "pool"
    )
    return (
        join_lookup(pairs, frequent_pairs, ["first", "second"], "left_semi")
        .selectExpr(
            "first", "second", f"explode({later_members_sql}) AS third", "players"
        )
        .groupBy("first", "second", "third")
        .agg(F.sum("players").alias("players"))
    )
