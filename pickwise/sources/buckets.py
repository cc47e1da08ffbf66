"""Match documents bucketed by match id, so that joins and aggregations on that key avoid a shuffle.

Spark only supports bucketing through its catalog. A marker file records the bucket count, and each session
registers the directory as an external table, so no shared metastore is needed.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pickwise.sources.folders import Folder
from pickwise.sources.schemas import INPUT_TABLES

_MARKER_PREFIX = "_buckets-"


class BucketedMatches:
    """An append-only bucketed table with the `matches` schema.

    Downstream readers deduplicate matches, so an interrupted append can safely be retried.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._folder = Folder(spark, path)

    def append(self, matches_df: DataFrame, num_buckets: int) -> None:
        """Append documents, writing one file per bucket. `num_buckets` is fixed by the first append."""
        if not self._folder.names():
            self._folder.mark(f"{_MARKER_PREFIX}{num_buckets}")
        if self._buckets() != num_buckets:
            raise ValueError(
                f"{self._path} has {self._buckets()} buckets, not {num_buckets}"
            )
        matches_df.repartition(num_buckets, "match_id").write.insertInto(
            self._declare()
        )

    def read(self) -> DataFrame:
        """Read all documents appended so far."""
        table_name = self._declare()
        self._spark.catalog.refreshTable(table_name)
        return self._spark.table(table_name)

    def _buckets(self) -> int:
        for name in self._folder.names():
            if name.startswith(_MARKER_PREFIX):
                return int(name.removeprefix(_MARKER_PREFIX))
        raise ValueError(f"{self._path} is not a folder of bucketed matches")

    def _declare(self) -> str:
        location = self._folder.address()
        num_buckets = self._buckets()
        table_name = f"pickwise_matches_{num_buckets}_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({INPUT_TABLES['matches']}) USING parquet"
            f" CLUSTERED BY (match_id) SORTED BY (match_id) INTO {num_buckets} BUCKETS LOCATION {{location}}",
            location=location,
        )
        return table_name
