"""Bradley-Terry champion strengths, fitted on head-to-head matchups within each role."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from pickwise.models.solving import solve_fixed_point
from pickwise.operators.relational import exprs
from pickwise.sources.scratch import materialize

# Win and loss probabilities of a champion with log-strength `value` against an anchor opponent of strength 1.
_BEATS_ANCHOR = "1 / (1 + exp(-value))"
_LOSES_TO_ANCHOR = "1 / (1 + exp(value))"


def fit_champion_strength(matchups: DataFrame) -> DataFrame:
    """Return the fitted `strength`, `games` and `wins` of each champion in each role.

    A prior of one win and one loss against an anchor opponent of strength 1 fixes the scale and keeps the
    estimate finite for champions with no wins or no losses.
    """
    matchups = materialize(
        matchups.select("role", "champion", "opponent", "games", "wins"), "matchups"
    )
    totals = matchups.groupBy("role", "champion").agg(
        *exprs("sum(games) AS games", "sum(wins) AS wins")
    )
    solved = solve_fixed_point(
        totals.withColumn("value", lit(0.0)), partial(_update_strengths, matchups)
    )
    return solved.selectExpr(*totals.columns, "exp(value) AS strength")


def _update_strengths(matchups: DataFrame, current: DataFrame) -> DataFrame:
    """Scale each strength by its ratio of wins to losses, each weighted by how unlikely it was (Newman, 2023)."""
    log_strengths = current.select("role", "champion", "value")
    weighted_outcomes = (
        matchups.join(log_strengths, ["role", "champion"])
        .join(log_strengths.toDF("role", "opponent", "opposing"), ["role", "opponent"])
        .groupBy("role", "champion")
        .agg(
            expr("sum(wins / (1 + exp(value - opposing))) AS gains"),
            expr("sum((games - wins) / (1 + exp(opposing - value))) AS losses"),
        )
    )
    # The prior is weak, so also recenter each role toward an average win probability of 50% against the anchor.
    shifts = current.groupBy("role").agg(
        expr(f"ln(sum({_LOSES_TO_ANCHOR}) / sum({_BEATS_ANCHOR})) AS shift")
    )
    next_value = (
        f"value + ln((gains + {_LOSES_TO_ANCHOR}) / (losses + {_BEATS_ANCHOR})) + shift"
    )
    return (
        current.join(weighted_outcomes, ["role", "champion"])
        .join(shifts, "role")
        .withColumn("stepped", expr(next_value))
    )
