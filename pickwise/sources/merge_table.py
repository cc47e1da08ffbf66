"""Merge-on-read Parquet tables that apply updates by appending each batch exactly once."""

import re
import uuid
import zlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, crc32, desc, lit, row_number

from pickwise.sources.files import read_folders
from pickwise.sources.folders import Folder

Transform = Callable[[DataFrame], DataFrame]

# Number of parts of equal span (batch count) that are compacted into one.
COMPACT_EVERY = 16
# Number of hash partitions per part in tables with a lookup key. Changing it breaks lookups on existing tables.
SHARDS = 32

_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9_-]+")


class _Part(NamedTuple):
    """A data directory covering batch numbers `first_step` through `step`. `batch` is the name of the last batch."""

    first_step: int
    step: int
    batch: str
    folder: str

    @property
    def span(self) -> int:
        return self.step - self.first_step + 1


class MergeTable:
    """A merge-on-read table whose content is `merge` applied to the rows of all committed batches.

    Each batch is written to its own directory and becomes visible only once its commit marker exists. Updates
    are therefore atomic and idempotent, with a cost proportional to the batch size. Compaction is size-tiered:
    only parts of equal span are combined, so reads scan few parts and old rows are rarely rewritten.

    `merge` receives an extra `step` column that increases with each batch. It must accept its own output as input,
    and each batch must already be merged internally. Without `merge`, the table is an append-only log.
    Concurrent writers are not supported. If `lookup_key` names a string column that `merge` groups by, parts are
    hash-partitioned and sorted by that column, so `lookup` scans little more than the requested key's rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Transform | None = None,
        lookup_key: str = "",
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, step int"
        self._merge = merge
        self._lookup_key = lookup_key
        self._markers = Folder(spark, f"{path}/commits")
        self._known_parts: list[_Part] = []

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [part.batch for part in self._parts() if part.span == 1]

    def apply(self, batch_name: str, df: DataFrame) -> None:
        """Commit `df` as `batch_name`. Does nothing if that batch has already been committed."""
        if not _BATCH_NAME_PATTERN.fullmatch(batch_name):
            raise ValueError(
                f"A batch name holds letters, digits, '-' and '_' only, not {batch_name!r}"
            )
        committed_batches = self.batches()
        if batch_name not in committed_batches:
            self._commit(len(committed_batches), len(committed_batches), batch_name, df)
            self._compact()

    def read(self, keep: Transform | None = None) -> DataFrame:
        """Return the merged rows.

        `keep` is a filter applied before merging. If it retains a row, it must retain all rows that supersede it.
        """
        return self._merged(self._current_parts(), keep)

    def unmerged(self) -> DataFrame:
        """Return the stored rows without merging them."""
        return self._rows(self._current_parts()).drop("step")

    def lookup(self, key: str) -> DataFrame:
        """Return the merged rows whose lookup key equals `key`. Other shards are pruned before file listing."""
        shard = f"shard={zlib.crc32(key.encode()) % SHARDS}"
        shard_parts = [
            part._replace(folder=f"{part.folder}/{shard}")
            for part in self._current_parts()
        ]
        existing_parts = [
            part
            for part in shard_parts
            if Folder(self._spark, f"{self._path}/data").holds(part.folder)
        ]
        return self._merged(
            existing_parts, lambda df: df.filter(col(self._lookup_key) == key)
        )

    def changes(self, batch_name: str) -> DataFrame:
        """Return the rows written by the given batch."""
        parts_by_batch = {part.batch: part for part in self._parts() if part.span == 1}
        return self._merged([parts_by_batch[batch_name]])

    def _rows(self, parts: Sequence[_Part]) -> DataFrame:
        paths = [f"{self._path}/data/{part.folder}" for part in parts]
        return read_folders(
            self._spark, self._schema, paths, recursiveFileLookup="true"
        )

    def _merged(
        self, parts: Sequence[_Part], keep: Transform | None = None
    ) -> DataFrame:
        df = self._rows(parts)
        if keep:
            df = keep(df).select(*df.columns)
        if self._merge and len(parts) > 1:
            df = self._merge(df)
        return df.drop("step")

    def _commit(
        self, first_step: int, step: int, batch_name: str, df: DataFrame
    ) -> None:
        folder = f"{first_step}.{step}.{batch_name}.{uuid.uuid4().hex[:12]}"
        df = df.withColumn("step", lit(step))
        partition_cols = ["shard"] if self._lookup_key else []
        if self._lookup_key:
            df = df.withColumn("shard", crc32(self._lookup_key) % SHARDS)
            df = df.hint("rebalance", "shard").sortWithinPartitions(
                "shard", self._lookup_key
            )
        df.write.partitionBy(*partition_cols).parquet(
            f"{self._path}/data/{folder}", compression="zstd"
        )
        self._markers.mark(folder)
        self._known_parts = [
            *self._known_parts,
            _Part(first_step, step, batch_name, folder),
        ]

    def _compact(self) -> None:
        latest_parts = self._current_parts()[-COMPACT_EVERY:]
        first, last = latest_parts[0], latest_parts[-1]
        if len(latest_parts) == COMPACT_EVERY and first.span <= last.span:
            self._commit(
                first.first_step, last.step, last.batch, self._merged(latest_parts)
            )
            self._compact()

    def _parts(self) -> list[_Part]:
        """Return all committed parts, oldest first. Markers are never deleted, so their count detects a stale cache."""
        if self._markers.entry_count() != len(self._known_parts):
            marker_fields = [(*name.split("."), name) for name in self._markers.names()]
            parts = [
                _Part(int(first), int(step), batch, name)
                for first, step, batch, _, name in marker_fields
            ]
            self._known_parts = sorted(parts, key=lambda part: (part.step, part.span))
        return self._known_parts

    def _current_parts(self) -> list[_Part]:
        """Return the parts that have not been superseded by compaction."""
        active_parts: list[_Part] = []
        for part in self._parts():
            active_parts = [
                *(older for older in active_parts if older.step < part.first_step),
                part,
            ]
        return active_parts


class KeyedTable(MergeTable):
    """A merge table with one row per key. Incoming rows are upserted, or act as tombstones if `deleted` is true.

    A batch must contain at most one row per key. The `deleted` column is optional.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        lookup_key: str = "",
    ) -> None:
        super().__init__(
            spark, path, f"{schema}, deleted boolean", self._newest, lookup_key
        )
        self._keys = keys

    def read(self, keep: Transform | None = None) -> DataFrame:
        return super().read(keep).filter("deleted IS NOT TRUE").drop("deleted")

    def lookup(self, key: str) -> DataFrame:
        return super().lookup(key).filter("deleted IS NOT TRUE").drop("deleted")

    def _newest(self, df: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("step"))
        )
        return df.withColumn("age", row_num).filter("age = 1").drop("age")
