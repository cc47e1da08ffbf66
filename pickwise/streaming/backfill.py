"""Backfill a streaming job by replaying stored tables in micro-batches."""

import math
from functools import partial

from pyspark.sql import DataFrame

from pickwise.concurrency import run_concurrently
from pickwise.sources.folders import Folder
from pickwise.sources.scratch import scratch_path
from pickwise.sources.tables import BATCH_BYTES, Tables
from pickwise.streaming.base import StreamJob

BATCHES = 3


def backfill(job: StreamJob, data_folder: str, batches: int = BATCHES) -> DataFrame:
    """Run a new job over its input tables in about `batches` micro-batches (more if large) and return its result."""
    tables = Tables(job.spark, data_folder)
    stream_factories = [
        partial(_stream_in_batches, tables, name, job, batches) for name in job.inputs
    ]
    job.start(*run_concurrently(job.spark, *stream_factories)).awaitTermination()
    return job.read()


def _stream_in_batches(
    tables: Tables, name: str, job: StreamJob, batches: int
) -> DataFrame:
    """Stream a table's files in place, unless it has too few and must first be rewritten as smaller files."""
    spark, path = tables.spark, tables.path(name)
    df = tables.read(name, job.pick_columns)
    if Folder(spark, path).file_count() < batches:
        path = scratch_path(spark, "deliveries")
        rows_per_file = math.ceil(
            df.count() / (batches * spark.sparkContext.defaultParallelism)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    folder = Folder(spark, path)
    reader = spark.readStream.schema(df.schema)
    if folder.size() > batches * BATCH_BYTES:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)
    return reader.option(
        "maxFilesPerTrigger", max(math.ceil(folder.file_count() / batches), 1)
    ).parquet(path)
