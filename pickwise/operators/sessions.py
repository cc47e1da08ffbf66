"""Sessionization: group a player's matches into sessions by the gap between consecutive start times."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pickwise.functions.times import epoch_micros, time_slot_start
from pickwise.operators.relational import exprs

SESSION_GAP = timedelta(minutes=90)

_SESSION_MERGE_AGGS = (
    "max(session_end) AS session_end",
    "sum(games) AS games",
    "bool_or(is_new) AS is_new",
)


def find_adjacent_sessions(
    sessions: DataFrame, new_matches: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the existing sessions within `gap` of the time range of their player's new matches."""
    time_ranges = new_matches.groupBy(col("player_id").alias("listed_player")).agg(
        (F.min("match_ts") - gap).alias("earliest"),
        (F.max("match_ts") + gap).alias("latest"),
    )
    join_condition = "player_id = listed_player AND session_end >= earliest AND session_start <= latest"
    # This predicate is pushed down to the scan, which skips files that contain only older sessions.
    recent_sessions = sessions.filter(
        col("session_end") >= new_matches.select(F.min("match_ts") - gap).scalar()
    )
    return recent_sessions.join(time_ranges, expr(join_condition), "left_semi")


def compute_session_changes(
    sessions: DataFrame, new_matches: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the sessions that new, deduplicated matches create or extend, flagging merged-away ones `deleted`.

    Rows that start in the same time slot of width `gap` belong to one session and are pre-aggregated before any
    shuffle. The window then sees one row per slot, so its size is bounded by the time range, even for bots.
    """
    intervals = sessions.selectExpr("*", "false AS is_new").union(
        new_matches.selectExpr("player_id", "match_ts", "match_ts", "1L", "true")
    )
    slot = time_slot_start(
        epoch_micros(col("session_start")), gap // timedelta(microseconds=1)
    )
    player_window = Window.partitionBy("player_id").orderBy("slot")
    previous_end = F.max("session_end").over(
        player_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start_aggs = (
        "min(session_start) AS start",
        "min(if(is_new, NULL, session_start)) AS stored",
    )
    # Each slot counts towards its enclosing session. An existing session whose start no longer begins a session
    # has been merged into another, so its old key is also emitted for deletion.
    affected_starts = "if(stored <> opened, array(opened, stored), array(opened))"
    return (
        intervals.groupBy("player_id", slot.alias("slot"))
        .agg(*exprs(*_SESSION_MERGE_AGGS, *start_aggs))
        .withColumn("continues", col("start") <= previous_end + gap)
        .withColumn(
            "opened", expr("max(if(continues, NULL, start))").over(player_window)
        )
        .selectExpr("*", f"explode({affected_starts}) AS session_start")
        .groupBy("player_id", "session_start")
        .agg(
            *exprs(*_SESSION_MERGE_AGGS, "bool_or(session_start <> opened) AS deleted")
        )
        .filter("is_new OR deleted")
        .drop("is_new")
    )
