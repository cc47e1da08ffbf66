"""Single-pass approximate aggregations over mergeable, bounded-size sketches. Only sketches are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pickwise.operators.relational import exprs
from pickwise.rules import COUNTERS

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
_PERCENTILES = (10, 50, 90, 99)
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# With this many counters, a handle's count is off by less than 0.03% of all requests.
_TRACKED_HANDLES = 10_000


def build_reach_sketches(picks: DataFrame) -> DataFrame:
    """Compute the number of `picks` and a HyperLogLog `sketch` of player ids per champion and patch."""
    # Hash the id first, because the sketch ignores empty strings.
    sketch_sql = f"hll_sketch_agg(xxhash64(player_id), {_HLL_LOG_REGISTERS}) AS sketch"
    return (
        picks.dropna(subset=["champion", "patch", "player_id"])
        .groupBy("champion", "patch")
        .agg(*exprs("count(*) AS picks", sketch_sql))
    )


def estimate_champion_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct `players` per champion and patch, plus a per-champion rollup under the patch 'all'."""
    return (
        sketches.withColumn("patch", expr("explode(array(patch, 'all'))"))
        .groupBy("champion", "patch")
        .agg(
            *exprs(
                "sum(picks) AS picks",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS players",
            )
        )
    )


def estimate_stat_quantiles(picks: DataFrame) -> DataFrame:
    """Estimate percentiles of each match counter per role, with the exact non-null count `n`."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in _PERCENTILES)
    summary_structs = ", ".join(
        f"struct('{stat}' AS stat, count({stat}) AS n,"
        f" percentile_approx({stat}, array({fractions}), {_QUANTILE_ACCURACY}) AS quantiles)"
        for stat in COUNTERS
    )
    return (
        picks.groupBy("role")
        .agg(expr(f"array({summary_structs}) AS summaries"))
        .selectExpr("role", "inline(summaries)")
        .filter("n > 0")
        .selectExpr(
            "role",
            "stat",
            "n",
            *[f"quantiles[{i}] AS p{p}" for i, p in enumerate(_PERCENTILES)],
        )
    )


def find_hot_handles(lookups: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the heavy hitters: every handle with at least `min_share` of all requests, counting repeats.

    Handles up to 10% below that threshold may also be returned.
    """
    threshold = 0.9 * min_share
    max_handles = int(1 / threshold) + 1
    top_k_sql = f"approx_top_k(handle, {max_handles}, {max(_TRACKED_HANDLES, 40 * max_handles)})"
    return (
        lookups.filter("handle IS NOT NULL")
        .selectExpr("count(*) AS total", f"{top_k_sql} AS top")
        .selectExpr("total", "inline(top) AS (handle, requests)")
        .filter(col("requests") >= col("total") * threshold)
        .drop("total")
    )
