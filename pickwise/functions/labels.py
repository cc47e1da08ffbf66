"""Display labels for profile values. Null and NaN are both treated as missing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit, nanvl, when

from pickwise.rules import FEATURE_SCALE, LEVEL_THRESHOLDS


def level(value: Column, cuts: tuple[float, float] = LEVEL_THRESHOLDS) -> Column:
    """Return 'low' below the first threshold, 'medium' below the second, else 'high'; null if missing."""
    cleaned = _nan_to_null(value)
    return (
        when(cleaned < cuts[0], "low")
        .when(cleaned < cuts[1], "medium")
        .when(cleaned.isNotNull(), "high")
    )


def percent(value: Column, scale: float = FEATURE_SCALE) -> Column:
    """Return the value as a percentage of `scale`, clamped to 0-100; 0 if missing or the scale is not positive."""
    if scale <= 0:
        return lit(0.0)
    return least(greatest(_nan_to_null(value) / scale * 100, lit(0.0)), lit(100.0))


def argmax_label(values: Mapping[str, Column]) -> Column:
    """Return the name of the largest value, breaking ties by mapping order; null if all values are missing."""
    max_value = greatest(*map(_nan_to_null, values.values()))
    return coalesce(*[when(value == max_value, name) for name, value in values.items()])


def _nan_to_null(value: Column) -> Column:
    return nanvl(value, lit(None))
