"""Base class for streaming jobs, with exactly-once writes and a single folder for checkpoint and output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pickwise.sources.merge_table import MergeTable
from pickwise.sources.schemas import PICK_COLUMNS
from pickwise.sources.tables import Tables


class StreamJob:
    """A streaming query whose micro-batches update a `MergeTable`.

    On restart, Spark replays the in-flight batch with the same batch ID and rows. The table skips batches
    that it has already committed, so no row is lost or duplicated. No job sets a watermark, because late
    rows must always be processed.
    """

    # The input tables passed to `transform` as streams, and the pick columns it needs from match documents.
    inputs: tuple[str, ...]
    pick_columns: tuple[str, ...] = PICK_COLUMNS
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, table: MergeTable) -> None:
        self.spark = spark
        self.folder = folder
        self.table = table

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. By default, return the single input unchanged."""
        (stream,) = streams
        return stream

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `transform`'s output. Applying it to `table` must be the last step."""
        self.table.apply(str(batch_id), batch_df)

    def read(self) -> DataFrame:
        """Read the result as of the last committed batch."""
        return self.table.read()

    def follow(self, data_folder: str, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, using its input table directories as file sources."""
        tables = Tables(self.spark, data_folder)
        return self.start(
            *[tables.stream(name, self.pick_columns) for name in self.inputs], **trigger
        )

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job on streams created with its own session, `self.spark`.

        Without a `trigger`, the query processes all available data and then stops.
        """
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._write_once)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def _write_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) in self.table.batches():
            # The tasks that compute a batch also commit its streaming state, so it must still be evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.write(batch_df, batch_id)
