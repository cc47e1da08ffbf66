"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from pickwise.sources.folders import Folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage. Data written there is kept until the application exits."""
    return f"{_get_run_folder(spark, _get_scratch_root(spark))}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write `frame` to a scratch table and read it back.

    This truncates the lineage, avoids recomputation across consumers, and gives the optimizer the actual size.
    """
    return _write_and_read_back(
        frame, scratch_path(frame.sparkSession, label), *partition_by
    )


@contextmanager
def staged(spark: SparkSession, frame: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on exit, so a stream can stage every micro-batch.

    Each micro-batch has its own session, so pass the job's session as `spark`.
    """
    path = scratch_path(spark, label)
    with Folder(spark, path).created_briefly():
        yield _write_and_read_back(frame, f"{path}/rows")


def _write_and_read_back(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    frame.write.partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


@cache
def _get_run_folder(spark: SparkSession, shared_folder: str) -> str:
    path = f"{shared_folder}/pickwise-{uuid.uuid4().hex}"
    Folder(spark, path).create_temporary()
    return path
