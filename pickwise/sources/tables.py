"""Readers for the raw input tables, each stored as a Parquet file or directory under one data folder."""

from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from pickwise.concurrency import run_concurrently
from pickwise.sources import schemas
from pickwise.sources.folders import Folder

# Soft limit on input bytes per micro-batch, regardless of the size of the backlog.
BATCH_BYTES = 64 << 30


class SchemaMismatch(ValueError):
    """Raised when an input table is missing, lacks a declared column, or has a column of the wrong type."""


class Tables:
    """Lazy readers for the tables in a data folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def size(self, *names: str) -> int:
        """Return the total size of the given tables in bytes, skipping any that do not exist."""
        folder = Folder(self.spark, f"{self.folder}/")
        return sum(
            Folder(self.spark, self.path(name)).size()
            for name in names
            if folder.holds(f"{name}.parquet")
        )

    def read(
        self, name: str, pick_columns: Collection[str] = schemas.PICK_COLUMNS
    ) -> DataFrame:
        """Read a table with its declared schema, pruning match documents to `pick_columns`."""
        return self.spark.read.schema(schemas.input_schema(name, pick_columns)).parquet(
            self.path(name)
        )

    def stream(
        self, name: str, pick_columns: Collection[str] = schemas.PICK_COLUMNS
    ) -> DataFrame:
        """Read a table as a file stream. The table must be stored as a directory."""
        reader = self.spark.readStream.schema(schemas.input_schema(name, pick_columns))
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(self.path(name))

    def matches(self, *columns: str) -> DataFrame:
        """Read match documents pruned to the given pick columns, or with all fields if none are given."""
        return self.read("matches", columns or schemas.PICK_COLUMNS)

    def check_schemas(self) -> None:
        """Raise `SchemaMismatch` listing all mismatches. Reads would silently return nulls for a missing column."""
        checks = [partial(self._problems, name) for name in schemas.INPUT_TABLES]
        if mismatches := list(chain(*run_concurrently(self.spark, *checks))):
            raise SchemaMismatch("; ".join(mismatches))

    def _problems(self, name: str) -> list[str]:
        try:
            actual_types = dict(
                _iter_leaf_fields(name, self.spark.read.parquet(self.path(name)).schema)
            )
        except AnalysisException as error:
            return [f"{name} cannot be read ({error.getCondition()})"]
        return [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in _iter_leaf_fields(name, self.read(name).schema)
            if actual_types.get(column) != expected_type
        ]


def _iter_leaf_fields(prefix: str, data_type: DataType) -> Iterator[tuple[str, str]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields(f"{prefix}.{field.name}", field.dataType)
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_fields(f"{prefix}[]", data_type.elementType)
    else:
        yield prefix, data_type.simpleString()
