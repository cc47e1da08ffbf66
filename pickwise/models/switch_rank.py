"""PageRank over the graph of champion switches between a player's consecutive matches."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lead, lit

from pickwise.models.solving import solve_fixed_point
from pickwise.operators.relational import exprs, share_of_total
from pickwise.sources.scratch import materialize

DAMPING_FACTOR = 0.85


def count_champion_switches(history: DataFrame) -> DataFrame:
    """Count `switches` from `source` to `target` in consecutive matches, with a zero-count self-loop per champion."""
    next_champion = lead("champion").over(
        Window.partitionBy("player_id").orderBy("match_ts", "match_id")
    )
    return (
        history.select(
            "champion", coalesce(next_champion, "champion").alias("following")
        )
        .selectExpr(
            "champion AS source", "explode(array(champion, following)) AS target"
        )
        .groupBy("source", "target")
        .agg(expr("count_if(source <> target) AS switches"))
    )


def compute_switch_rank(history: DataFrame) -> DataFrame:
    """Compute each champion's PageRank (`pull`) from a random walk that follows switches or teleports.

    Teleportation is uniform, so PageRank is proportional to the expected visits of walks that start once at
    every champion and stop at their first teleport.
    """
    switches = materialize(count_champion_switches(history), "switches")
    degrees = (
        switches.selectExpr(
            "stack(2, target, switches, 0L, source, 0L, switches) AS (champion, arriving, leaving)"
        )
        .groupBy("champion")
        .agg(*exprs("sum(arriving) AS switches_in", "sum(leaving) AS switches_out"))
    )
    visits = solve_fixed_point(
        degrees.withColumn("value", lit(1.0)), partial(_propagate_visits, switches)
    )
    return visits.withColumn("pull", share_of_total(visits, "value")).drop("value")


def _propagate_visits(switches: DataFrame, visits: DataFrame) -> DataFrame:
    contributions = visits.selectExpr(
        "champion AS source", "value / greatest(switches_out, 1) AS share"
    )
    by_target = switches.join(contributions, "source").groupBy(
        col("target").alias("champion")
    )
    next_value = expr(f"1 + {DAMPING_FACTOR}D * sum(switches * share) AS stepped")
    return visits.join(by_target.agg(next_value), "champion")
