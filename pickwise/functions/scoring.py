"""Terms of the recommendation score. Each is null if any of its inputs is null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, log1p

from pickwise.rules import DEFAULT_WEIGHTS, FEATURE_SCALE, Weights


def euclidean_distance(left: Iterable[str], right: Iterable[str]) -> Column:
    """Return the Euclidean distance between two points whose coordinates are SQL expressions."""
    squared_diffs = [
        f"({a} - {b}) * ({a} - {b})" for a, b in zip(left, right, strict=True)
    ]
    return expr(f"sqrt({' + '.join(squared_diffs)})")


def similarity(feature_distance: Column) -> Column:
    """Convert a distance to a similarity: 1 for an exact match, approaching 0 as the distance grows."""
    return 1 / (1 + feature_distance)


def popularity(games: Column) -> Column:
    """Return the log-scaled pick count. This is the only term without an upper bound."""
    return log1p(games)


def difficulty_fit(difficulty: Column, usual_difficulty: Column) -> Column:
    """Return 1 at the player's usual difficulty, falling linearly to 0 at `FEATURE_SCALE` away; not clamped."""
    return (FEATURE_SCALE - F.abs(difficulty - usual_difficulty)) / FEATURE_SCALE


def weighted_score_sql(weights: Weights = DEFAULT_WEIGHTS) -> str:
    """Return SQL for the weighted sum of the similarity, win_rate, popularity and difficulty_fit columns."""
    return " + ".join(
        f"{float(weight)}D * {term}" for term, weight in weights._asdict().items()
    )


def quantize_score_sql(score: str) -> str:
    """Return SQL that quantizes a score to integer units of 1e-9, so floating-point noise cannot break a tie."""
    return f"floor(({score}) * 1e9 + 0.5D)"
