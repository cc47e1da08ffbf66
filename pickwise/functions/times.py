"""Expressions for UTC timestamps stored as TIMESTAMP_NTZ. All are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, timestamp_add, when

_EPOCH = datetime(1970, 1, 1)
# The years 1 to 9999, in epoch milliseconds.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def timestamp_literal(moment: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal for a naive UTC datetime."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    timestamp = timestamp_add("MILLISECOND", millis, timestamp_literal(_EPOCH))
    return when(millis.between(*_EPOCH_MILLIS_RANGE), timestamp)


def epoch_micros(moment: Column) -> Column:
    """Convert a timestamp to epoch microseconds. Avoids `timestamp_diff`, which uses the session time zone."""
    seconds = (moment - timestamp_literal(_EPOCH)).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("bigint")


def week_number(moment: str) -> Column:
    """Return the week index of the named timestamp column, counted from the first Monday of 1970."""
    return expr(f"floor(datediff(date({moment}), DATE '1970-01-05') / 7)")


def time_slot_start(micros: Column, window_micros: int) -> Column:
    """Return the start, in epoch microseconds, of the tumbling window that contains the given instant."""
    return micros - pmod(micros, lit(window_micros))
