"""Streaming jobs over raw dump lines."""

from pyspark.sql import DataFrame, SparkSession

from pickwise.operators import dump, meta
from pickwise.operators.picks import PICK_COUNT
from pickwise.operators.relational import exprs
from pickwise.rules import MIN_GAMES
from pickwise.session import derive_session
from pickwise.sources import schemas
from pickwise.sources.merge_table import KeyedTable, MergeTable
from pickwise.sources.scratch import staged
from pickwise.streaming.base import StreamJob


class LiveMeta(StreamJob):
    """Maintain the meta table. State tracks every group, so counts are complete when one reaches `min_games`.

    Each batch commits every state partition and the state is tiny, so the job uses few shuffle partitions.
    """

    inputs = ("match_lines",)
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, min_games: int = MIN_GAMES
    ) -> None:
        table = KeyedTable(spark, f"{folder}/meta", schemas.META, ["champion", "role"])
        super().__init__(
            derive_session(spark, {"spark.sql.shuffle.partitions": "4"}), folder, table
        )
        self._min_games = min_games

    def transform(self, lines: DataFrame) -> DataFrame:
        return meta.build_meta(lines, self._min_games)


class DumpIntake(StreamJob):
    """Ingest the dump, keeping the latest document per match and writing rejected lines to `quarantine`."""

    inputs = ("match_lines",)

    _DOCUMENTS = (
        f"{schemas.INPUT_TABLES['matches']}, picks int, "
        "line_id bigint, landed_at timestamp_ntz, copies bigint, first_landed timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        table = MergeTable(
            spark, f"{folder}/matches", self._DOCUMENTS, _merge_duplicates
        )
        super().__init__(spark, folder, table)
        self.quarantine = MergeTable(
            spark, f"{folder}/quarantine", schemas.REJECTED_LINES
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return dump.drop_accepted_text(dump.parse_lines(lines))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(self.spark, batch_df, "parsed-batch") as parsed_df:
            accepted_df = dump.filter_accepted_lines(parsed_df).selectExpr(
                "*",
                f"{PICK_COUNT} AS picks",
                "1L AS copies",
                "landed_at AS first_landed",
            )
            self.quarantine.apply(str(batch_id), dump.rejected_lines(parsed_df))
            self.table.apply(str(batch_id), _merge_duplicates(accepted_df))


def _merge_duplicates(copies: DataFrame) -> DataFrame:
    latest_exprs = [
        f"max_by({name}, struct(landed_at, line_id)) AS {name}"
        for name in ("match_ts", "info", "picks", "line_id", "landed_at")
    ]
    return copies.groupBy("match_id").agg(
        *exprs(
            *latest_exprs, "sum(copies) AS copies", "min(first_landed) AS first_landed"
        )
    )
