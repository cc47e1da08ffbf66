"""Column expressions for rounding and basic statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    rint,
    shiftrightunsigned,
    signum,
    sqrt,
    when,
    xxhash64,
)

# Multiplying by this constant splits a double into two halves of 26 bits (Dekker, 1971).
_SPLITTER = 2.0**27 + 1
_MAX_DIGITS = 11


def round_exact(value: Column, digits: int) -> Column:
    """Round the double's exact binary value, ties to even, as Python's `round` does.

    Spark's `round` and `bround` use the shortest decimal representation, so both treat 1/40 as a tie although
    the double is above 0.025. Here, when the scaled value ends in .5, the product's rounding error breaks the tie.
    """
    if not 0 <= digits <= _MAX_DIGITS:
        raise ValueError(f"digits must lie between 0 and {_MAX_DIGITS}")
    scale = 10.0**digits
    scaled = value * scale
    split_product = value * _SPLITTER
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    return rint(when(is_tie, scaled + signum(error) / 2).otherwise(scaled)) / scale


def kda(kills: Column, deaths: Column, assists: Column) -> Column:
    """Return (kills + assists) / deaths, unrounded. Zero deaths count as one; any null input gives null."""
    return (kills.cast("double") + assists) / when(deaths < 1, 1).otherwise(deaths)


def wilson_lower_bound(rate: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval, which penalizes rates based on few trials."""
    n = trials.cast("double")
    margin = z * sqrt(rate * (1 - rate) / n + z * z / (4 * n * n))
    return when(rate == 0, 0.0).otherwise(
        (rate + z * z / (2 * n) - margin) / (1 + z * z / n)
    )


def hash_to_unit_interval(*columns: Column | str, seed: int = 0) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*columns, lit(seed)), 11) / 2.0**53
