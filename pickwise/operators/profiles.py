"""Player profiles aggregated from match history: style, performance, favorite roles and champion pool.

History length is bounded, so windows and collected lists over a single history stay small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, desc

from pickwise.functions.labels import argmax_label, level, percent
from pickwise.functions.numbers import round_exact
from pickwise.functions.text import join_labels
from pickwise.operators.joins import join_lookup
from pickwise.operators.relational import exprs, share_of_group, top_n_per_group
from pickwise.operators.spelling import with_catalog_flag
from pickwise.rules import FAVORITE_ROLES, FEATURES, PERFORMANCE_COUNTERS, STYLES

PLAYER_KEYS = ("player_id",)

# History column -> its aggregate expression in the summary.
_AGGREGATE_EXPRS = {
    "win": "sum(win) AS wins",
    "matched": "count(matched) AS matched_games",
    **{name: f"avg({name}) AS {name}" for name in (*FEATURES, *PERFORMANCE_COUNTERS)},
}
# Roles by descending frequency, then by name. `named_roles` excludes the null role, which sorts last in ties.
_ROLES_BY_FREQUENCY = """
    sort_array(filter(
        array_append(
            transform(array_distinct(named_roles), name -> named_struct(
                'minus_games', bigint(size(array_remove(named_roles, name)) - size(named_roles)),
                'unnamed', false,
                'role', name)),
            named_struct('minus_games', size(named_roles) - games, 'unnamed', true, 'role', string(NULL))),
        tally -> tally.minus_games < 0)).role
"""


def with_features(
    rows: DataFrame, catalog: DataFrame, on: Sequence[str] = ("champion",)
) -> DataFrame:
    """Left-join champion features by exact name. `matched` is true for matched rows and null otherwise."""
    return join_lookup(
        rows, catalog.selectExpr(*on, *FEATURES, "true AS matched"), on, "left"
    )


def summarize_history(
    history: DataFrame,
    keys: Sequence[str] = PLAYER_KEYS,
    role_count: int = FAVORITE_ROLES,
    extras: Sequence[str] = (),
) -> DataFrame:
    """Summarize each history in a single aggregation. Spark prunes any columns the caller does not use.

    Returns `games`, the favorite `roles` in order, the champions `played` and their sorted, distinct `pool`.
    Also returns `wins`, `matched_games` and the means when their source columns are present.
    `extras` holds additional SQL aggregate expressions.
    """
    metric_exprs = [
        sql for source, sql in _AGGREGATE_EXPRS.items() if source in history.columns
    ]
    list_exprs = [
        "collect_list(champion) AS played",
        "collect_list(role) AS named_roles",
    ]
    return (
        history.groupBy(*keys)
        .agg(*exprs("count(*) AS games", *metric_exprs, *list_exprs, *extras))
        .selectExpr(
            "*",
            "sort_array(array_distinct(played)) AS pool",
            f"slice({_ROLES_BY_FREQUENCY}, 1, {role_count}) AS roles",
        )
        .drop("named_roles")
    )


def build_profiles(
    history: DataFrame,
    champions: DataFrame,
    keys: Sequence[str] = PLAYER_KEYS,
    role_count: int = FAVORITE_ROLES,
    extras: Sequence[str] = (),
) -> DataFrame:
    """Build history summaries with mean features for the recommender. Nulls are ignored per column."""
    return summarize_history(
        with_features(history, champions), keys, role_count, extras
    )


def role_counts(history: DataFrame) -> DataFrame:
    """Count `games` per player and role. Null roles form their own group."""
    return history.groupBy("player_id", "role").agg(count("*").alias("games"))


def favorite_roles(history: DataFrame, role_count: int = FAVORITE_ROLES) -> DataFrame:
    """Return each player's most played roles as ranked rows, with their share of the player's games."""
    counts = role_counts(history).withColumn(
        "share", share_of_group("games", "player_id")
    )
    favorites = top_n_per_group(
        counts, PLAYER_KEYS, [desc("games"), asc_nulls_last("role")], role_count
    )
    return favorites.select("player_id", "rank", "role", "games", "share")


def champion_pools(history: DataFrame, champions: DataFrame) -> DataFrame:
    """Aggregate games, wins, share of games and last played time per player and recently played champion."""
    champion_stats = history.groupBy("player_id", "champion").agg(
        *exprs("count(*) AS games", "sum(win) AS wins", "max(match_ts) AS last_played")
    )
    share = share_of_group("games", "player_id").alias("share")
    pools = champion_stats.select(
        "player_id", "champion", "games", "wins", share, "last_played"
    )
    return with_catalog_flag(pools, champions)


def round_profiles(profiles: DataFrame) -> DataFrame:
    """Round the means for display: features to 2 decimal places, performance metrics to 1."""
    scales = dict.fromkeys(FEATURES, 2) | dict.fromkeys(PERFORMANCE_COUNTERS, 1)
    return profiles.withColumns(
        {name: round_exact(col(name), scale) for name, scale in scales.items()}
    )


def with_labels(profiles: DataFrame) -> DataFrame:
    """Add labels after rounding the means, so that labels always agree with the displayed values."""
    styles = {name: col(name) for name in STYLES}
    return round_profiles(profiles).withColumns(
        {
            "role_badge": join_labels(col("roles"), ", "),
            **{f"{name}_level": level(value) for name, value in styles.items()},
            **{f"{name}_pct": percent(value) for name, value in styles.items()},
            "dominant_stat": argmax_label(styles),
        }
    )
