"""Stream deduplication with no limit on how late a duplicate can arrive."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pickwise.functions.times import week_number
from pickwise.operators.relational import first_per_group
from pickwise.sources.files import read_partitions
from pickwise.sources.merge_table import Transform


class Arrivals(NamedTuple):
    """The previously unseen rows of a micro-batch and the week partitions that the batch touches."""

    rows: DataFrame
    weeks: frozenset[int]


class ArrivalLog:
    """A deduplicated log of a stream's rows, stored in a table partitioned by `week` and `batch`.

    Duplicates share an event time, so a batch is only compared against the weeks it touches. Without a
    watermark, `dropDuplicates` would keep every key in state indefinitely and shuffle all duplicates of a row
    to one task. This log deduplicates map-side, before the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time_column: str,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, week bigint, batch bigint"
        self._keys = list(keys)
        self._time = time_column

    def admit(
        self, batch_df: DataFrame, batch_id: int, prepare: Transform = lambda df: df
    ) -> Arrivals:
        """Log and return the rows not seen in earlier batches, after applying `prepare` to them.

        Rows with a null event time are dropped. A replayed batch overwrites its own partitions.
        """
        dated_df = batch_df.withColumn("week", week_number(self._time)).filter(
            "week IS NOT NULL"
        )
        weeks = frozenset(
            week for (week,) in dated_df.select("week").distinct().collect()
        )
        seen_keys = self.read(weeks).filter(f"batch < {batch_id}").select(*self._keys)
        new_df = prepare(
            first_per_group(dated_df, self._keys).join(
                seen_keys, self._keys, "left_anti"
            )
        )
        writer = new_df.withColumn("batch", lit(batch_id)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._path, "overwrite", partitionBy=["week", "batch"])
        return Arrivals(
            self.read(weeks).filter(f"batch = {batch_id}").drop("week", "batch"), weeks
        )

    def read(self, weeks: Collection[int]) -> DataFrame:
        """Read the logged rows from the given week partitions."""
        return read_partitions(
            self._spark, self._schema, self._path, [f"week={week}" for week in weeks]
        )
