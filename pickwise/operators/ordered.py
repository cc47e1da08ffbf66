"""Skew-resistant, order-dependent calculations that split hot keys across tasks.

A window partitioned by player puts every bot match in a single task. Here rows are range-partitioned on
both the key and the sort columns, so a hot key spans as many partitions as needed. Only per-partition
aggregates or a few context rows cross partition boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, struct, zeroifnull

from pickwise.sources.scratch import materialize

BLOCK_ROWS = 4_096

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_BITS = 33


def partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by `order_by`, adding the partition index `range_id` and the row index `range_row`.

    The result is materialized because range bounds are sampled and all consumers must see the same ones.
    """
    partitioned = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS range_id",
            f"monotonically_increasing_id() & {2**_ROW_BITS - 1} AS range_row",
        )
    )
    return materialize(partitioned, "ranges")


def with_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `position`, a consecutive, zero-based global row index sorted by `order_by`."""
    partitioned = partition_by_range(df, order_by)
    sizes = dict(partitioned.groupBy("range_id").count().collect())
    offsets = accumulate(
        (sizes.get(range_id, 0) for range_id in range(max(sizes, default=0))), initial=0
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[range_id]"
    return partitioned.selectExpr(*df.columns, f"{offset_expr} + range_row AS position")


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `value_col` per key, including the current row."""
    partitioned = partition_by_range(df, [*keys, *order_by]).withColumn(
        "range_key", struct(*keys, "range_id")
    )
    preceding_ranges = (
        Window.partitionBy(*[f"range_key.{key}" for key in keys])
        .orderBy("range_key.range_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only the first key in a range can have rows in earlier ranges, so this has at most one row per range.
    offsets = (
        partitioned.groupBy("range_key")
        .agg(F.sum(value_col).alias("subtotal"))
        .select("range_key", F.sum("subtotal").over(preceding_ranges).alias("carried"))
        .filter("carried IS NOT NULL")
    )
    running_window = (
        Window.partitionBy("range_key")
        .orderBy("range_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(broadcast(offsets), "range_key", "left").select(
        *df.columns,
        (F.sum(value_col).over(running_window) + zeroifnull("carried")).alias(
            "running_total"
        ),
    )


def split_into_overlapping_blocks(df: DataFrame, context_rows: int) -> DataFrame:
    """Split rows into blocks by `position`, replicating the preceding `context_rows` rows into each block.

    Adds `block`, and `is_context` to flag replicated rows. A window over one block can look back that far.
    """
    own_block = f"position DIV {BLOCK_ROWS}"
    last_block = f"(position + {context_rows}) DIV {BLOCK_ROWS}"
    blocks = df.selectExpr(
        "*", f"explode(sequence({own_block}, {last_block})) AS block"
    )
    return blocks.selectExpr("*", f"block <> {own_block} AS is_context")
