"""Champion and role statistics over flattened picks. Unknown results are always counted as losses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    struct,
)

from pickwise.functions.numbers import kda
from pickwise.functions.text import split_tags
from pickwise.operators.meta import count_picks
from pickwise.operators.relational import (
    exprs,
    first_per_group,
    share_of_group,
    repartition_for_fanout,
)
from pickwise.rules import COUNTERS, RANKED

_PER_MINUTE = {
    "damage": "damage_dealt",
    "taken": "damage_taken",
    "gold": "gold",
    "vision": "vision",
}
_GROUPING_ID_BITS = {"game_mode": 4, "role": 2, "champion": 1}


def meta_rollup(picks: DataFrame) -> DataFrame:
    """Compute games, distinct players and win rate for every grouping set of mode, role and champion.

    `rolled` is the grouping ID: bits 4, 2 and 1 are set when mode, role and champion are rolled up. `cube` with
    a distinct count would expand every row eight times. Instead, each player is counted only on their first row
    in each group, which makes player counts additive, so only the finest-grained aggregates are expanded.
    """
    grouping_ids = range(2 ** len(_GROUPING_ID_BITS))
    player_counts_sql = ", ".join(
        f"count_if(first_{gid} AND player_id IS NOT NULL)" for gid in grouping_ids
    )
    return (
        _with_first_row_flags(
            repartition_for_fanout(
                count_picks(picks, *_GROUPING_ID_BITS, "player_id"), ["player_id"]
            )
        )
        .groupBy(*_GROUPING_ID_BITS)
        .agg(
            *exprs(
                "sum(games) AS games",
                "sum(wins) AS wins",
                f"array({player_counts_sql}) AS by_subset",
            )
        )
        .selectExpr("*", "posexplode(by_subset) AS (rolled, players)")
        .withColumns(
            {
                name: expr(f"if(rolled & {bit} = 0, {name}, NULL)")
                for name, bit in _GROUPING_ID_BITS.items()
            }
        )
        .groupBy("rolled", *_GROUPING_ID_BITS)
        .agg(
            *exprs(
                "sum(games) AS games", "sum(players) AS players", "sum(wins) AS wins"
            )
        )
        .selectExpr(
            "rolled", *_GROUPING_ID_BITS, "games", "players", "wins / games AS win_rate"
        )
    )


def _with_first_row_flags(pick_counts: DataFrame) -> DataFrame:
    """Add a `first_<grouping ID>` flag per grouping set, true for exactly one row per player and group.

    The input has one row per player, mode, role and champion. Every coarser grouping set is a prefix of one of
    three sort orders.
    """
    flagged = pick_counts.withColumn("first_0", lit(True))
    for sort_keys in (
        ("game_mode", "role"),
        ("role", "champion"),
        ("champion", "game_mode"),
    ):
        previous_keys = lag(struct(*sort_keys)).over(
            Window.partitionBy("player_id").orderBy(*sort_keys)
        )
        flags = {}
        for group_keys in ((), sort_keys[:1], sort_keys):
            gid = sum(
                bit for name, bit in _GROUPING_ID_BITS.items() if name not in group_keys
            )
            boundary_checks = [
                "previous IS NULL",
                *[f"NOT previous.{name} <=> {name}" for name in group_keys],
            ]
            flags[f"first_{gid}"] = expr(" OR ".join(boundary_checks))
        flagged = (
            flagged.withColumn("previous", previous_keys)
            .withColumns(flags)
            .drop("previous")
        )
    return flagged


def champion_performance(picks: DataFrame) -> DataFrame:
    """Compute KDA, kill participation and per-minute rates per champion and role, from picks with valid counters."""
    validity_checks = ["duration > 0", *[f"{name} >= 0" for name in COUNTERS]]
    sum_exprs = [
        f"sum({name}) AS {name}" for name in (*COUNTERS, "duration", "team_kills")
    ]
    return (
        picks.dropna(subset=["champion", "team"])
        .filter(" AND ".join(validity_checks))
        .withColumn(
            "team_kills", F.sum("kills").over(Window.partitionBy("match_id", "team"))
        )
        .groupBy("champion", "role")
        .agg(*exprs("count(*) AS games", *sum_exprs))
        .withColumn("kda", kda(col("kills"), col("deaths"), col("assists")))
        .selectExpr(
            "champion",
            "role",
            "games",
            "kda",
            *[
                f"{counter} / (duration / 60) AS {name}_per_min"
                for name, counter in _PER_MINUTE.items()
            ],
            "try_divide(kills + assists, team_kills) AS kill_participation",
        )
    )


def role_agreement(picks: DataFrame) -> DataFrame:
    """Cross-tabulate `role` (used by histories) against `individual_role` (used by the meta), per game mode."""
    return (
        picks.groupBy("game_mode", "role", "individual_role")
        .agg(count("*").alias("picks"))
        .withColumn("share", share_of_group("picks", "game_mode", "role"))
        .selectExpr("*", "(role = individual_role) IS TRUE AS agrees")
    )


def observed_lanes(picks: DataFrame, champions: DataFrame) -> DataFrame:
    """Compare each champion's most played role in ranked games with its manually maintained catalog lane."""
    role_counts = (
        picks.filter(f"game_mode = '{RANKED}' AND role IS NOT NULL")
        .groupBy("champion", "role")
        .agg(count("*").alias("games"))
        .withColumn("picks", F.sum("games").over(Window.partitionBy("champion")))
    )
    top_roles = first_per_group(role_counts, ["champion"], [desc("games"), "role"])
    return champions.join(top_roles, "champion", "left").selectExpr(
        "champion",
        "lane AS catalog_lane",
        "coalesce(picks, 0) AS picks",
        "role AS observed_role",
        "games / picks AS share",
        "lane = role AS agrees",
    )


def tag_meta(picks: DataFrame, champions: DataFrame) -> DataFrame:
    """Aggregate the meta by champion tag and role. A pick counts once for each of its champion's distinct tags."""
    tags = champions.select(
        "champion", explode(array_distinct(split_tags(col("tags")))).alias("tag")
    )
    return (
        count_picks(picks, "champion", "role")
        .join(tags, "champion")
        .groupBy("tag", "role")
        .agg(
            *exprs(
                "sum(games) AS games",
                "count(*) AS champions",
                "sum(wins) / sum(games) AS win_rate",
            )
        )
    )
