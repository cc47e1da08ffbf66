"""Small relational building blocks that are robust to data skew."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    try_divide,
)


def exprs(*sql_exprs: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods such as `agg` that do not accept SQL strings."""
    return [expr(sql) for sql in sql_exprs]


def build_dimension_grid(
    spark: SparkSession, **dimensions: Iterable[int | str]
) -> DataFrame:
    """Build the Cartesian product of the dimension values: the rows a report shows even without data."""
    grid = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        grid = grid.withColumn(name, explode(lit(list(values))))
    return grid.select(*dimensions)


def repartition_for_fanout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` ahead of a step that multiplies rows.

    The explicit partition count keeps AQE from coalescing partitions that are still small at this point.
    """
    spark = df.sparkSession
    num_partitions = (
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return df.repartition(int(num_partitions), *keys)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first `count` rows of each group, numbered from 1 in `rank_column`.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most `count` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(f"{rank_column} <= {count}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first row of each group. Omit `order_by` when the rows of a group are exact duplicates."""
    return top_n_per_group(df, keys, order_by or keys, 1, "place_in_group").drop(
        "place_in_group"
    )


def find_duplicate_keys(df: DataFrame, key: str, condition: str = "true") -> DataFrame:
    """Return the values of `key` that occur in multiple rows, at least one of which satisfies `condition`."""
    flagged_keys = df.groupBy(key).agg(
        expr(f"count(*) > 1 AND bool_or({condition}) AS is_repeated")
    )
    return flagged_keys.filter("is_repeated").select(key)


def share_of_group(column: str, *keys: str) -> Column:
    """Return `column` as a fraction of its group's total. Intended for rows that are already aggregated."""
    return col(column) / F.sum(column).over(Window.partitionBy(*keys))


def share_of_total(df: DataFrame, column: str) -> Column:
    """Return `column` as a fraction of its sum over `df`, or null if that sum is 0. Scans `df` a second time."""
    return try_divide(column, df.select(F.sum(column)).scalar())


def with_previous_value(
    releases: DataFrame, column: str, order_by: Sequence[Column]
) -> DataFrame:
    """Pair each distinct value of `column`, except the first, with its predecessor as `previous_<column>`.

    Intended for release lists such as patches, whose distinct values fit in one row.
    """
    sorted_values = sort_array(collect_set(struct(*order_by, column))).getField(column)
    return (
        releases.select(sorted_values.alias("names"))
        .selectExpr("names", f"posexplode(names) AS (place, {column})")
        .filter("place > 0")
        .selectExpr(column, f"get(names, place - 1) AS previous_{column}")
    )


def explode_member_pairs(df: DataFrame, array_column: str) -> DataFrame:
    """Explode a short, sorted array of distinct members into its pairs `first <= second`.

    Self-pairs are included, so one aggregation counts both members and pairs. The array must be short by
    construction, like one team or one champion pool; pairs are generated within the row and are meant to be
    aggregated in the same task.
    """
    return (
        df.selectExpr("*", f"posexplode_outer({array_column}) AS (first_place, first)")
        .selectExpr(
            "*",
            f"explode(slice({array_column}, first_place + 1, size({array_column}))) AS second",
        )
        .drop(array_column, "first_place")
    )
