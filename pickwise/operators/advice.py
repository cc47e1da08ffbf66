"""Explanations, tier list fallbacks and ban suggestions that supplement the personalized recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr

from pickwise.functions.numbers import wilson_lower_bound
from pickwise.functions.scoring import euclidean_distance
from pickwise.operators.joins import join_lookup
from pickwise.operators.profiles import with_features
from pickwise.operators.relational import (
    first_per_group,
    repartition_for_fanout,
    top_n_per_group,
)
from pickwise.rules import FEATURES, HISTORY_LENGTH, RECOMMENDATIONS


def with_fallback(
    players: DataFrame,
    profiles: DataFrame,
    recommendations: DataFrame,
    tiers: DataFrame,
    count: int = RECOMMENDATIONS,
    history_length: int = HISTORY_LENGTH,
) -> DataFrame:
    """Return `count` champions per player: their `recommendations`, padded with the best unplayed ones in `tiers`.

    A history excludes at most `history_length` champions, so only the top of the tier list is needed.
    """
    tier_order = [desc("lower_bound"), "champion", "role"]
    top_champions = (
        first_per_group(tiers, ["champion"], tier_order)
        .orderBy(*tier_order)
        .limit(history_length + count)
    )
    fallback = top_champions.selectExpr(
        f"{_collect_sorted_offers_sql('-lower_bound', 'tier_list')} AS reserve"
    ).scalar()
    personal = recommendations.groupBy("player_id").agg(
        expr(f"{_collect_sorted_offers_sql('rank', 'personal')} AS own")
    )
    eligible_fallback = (
        "filter(reserve, offer -> NOT array_contains(taken, offer.champion))"
    )
    return (
        players.select("player_id")
        .distinct()
        .join(profiles.select("player_id", "pool"), "player_id", "left")
        .join(personal, "player_id", "left")
        .withColumns({"own": expr("coalesce(own, array())"), "reserve": fallback})
        .withColumn("taken", expr("concat(coalesce(pool, array()), own.champion)"))
        .selectExpr(
            "player_id",
            f"posexplode(slice(concat(own, {eligible_fallback}), 1, {count})) AS (place, offer)",
        )
        .selectExpr("player_id", "place + 1 AS rank", "offer.*")
    )


def with_closest_played_champion(
    recommendations: DataFrame, profiles: DataFrame, champions: DataFrame
) -> DataFrame:
    """Add each recommendation's `familiar_champion`: the player's nearest played champion in feature space.

    For a player with recommendations, each feature is non-null for at least one played champion, but no single
    champion may have all four. In that case `distance` is null.
    """
    played_champions = (
        repartition_for_fanout(profiles, ["player_id"])
        .selectExpr("player_id", "explode(played) AS champion")
        .groupBy("player_id", "champion")
        .agg(F.count("*").alias("familiar_games"))
        .transform(with_features, champions)
        .withColumnsRenamed(
            {name: f"familiar_{name}" for name in ("champion", *FEATURES)}
        )
    )
    distances = (
        with_features(recommendations, champions)
        .join(played_champions.hint("merge"), "player_id")
        .withColumn(
            "distance",
            euclidean_distance(
                FEATURES, [f"double(familiar_{name})" for name in FEATURES]
            ),
        )
        .select(
            "player_id",
            "rank",
            "champion",
            "role",
            "familiar_champion",
            "familiar_games",
            "distance",
        )
    )
    distance_order = [
        asc_nulls_last("distance"),
        desc("familiar_games"),
        "familiar_champion",
    ]
    return first_per_group(distances, ["player_id", "rank"], distance_order)


def find_worst_opponents(
    matchups: DataFrame, count: int = RECOMMENDATIONS
) -> DataFrame:
    """Return the top `count` opponents per champion and role by `threat`, the Wilson lower bound of the loss rate.

    Only opponents that won more than half of their games against the champion are included.
    """
    threat = wilson_lower_bound(expr("(games - wins) / games"), col("games"))
    losing_matchups = matchups.filter("2 * wins < games").withColumn("threat", threat)
    return top_n_per_group(
        losing_matchups, ["role", "champion"], [desc("threat"), "opponent"], count
    )


def suggest_bans(history: DataFrame, opponents: DataFrame) -> DataFrame:
    """Look up each player's most played champion and role in the materialized output of `find_worst_opponents`."""
    pick_counts = (
        history.filter("role IS NOT NULL")
        .groupBy("player_id", "champion", "role")
        .count()
    )
    most_played = first_per_group(
        pick_counts, ["player_id"], [desc("count"), "champion", "role"]
    )
    return join_lookup(most_played, opponents, ["champion", "role"]).selectExpr(
        "player_id",
        "champion",
        "role",
        "rank",
        "opponent AS ban",
        "games AS duels",
        "threat",
    )


def _collect_sorted_offers_sql(sort_key: str, source: str) -> str:
    offer = f"struct(champion, role, '{source}' AS source) AS offer"
    return f"sort_array(collect_list(struct({sort_key}, {offer}))).offer"
