"""Stores used to serve requests, updated together with each batch to keep them in sync."""

from pyspark.sql import DataFrame, SparkSession

from pickwise.concurrency import memoize, run_concurrently
from pickwise.jobs.stores import AccountStore, HistoryStore, MatchStore
from pickwise.operators import dump, meta
from pickwise.settings import DEFAULTS, Settings
from pickwise.sources import files, schemas
from pickwise.sources.merge_table import MergeTable
from pickwise.sources.tables import Tables


class ServingStores:
    """The `matches`, `accounts`, `history` and `picks` stores under `folder`, and the `meta` derived from the picks."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self._spark = spark
        self._settings = settings
        self.meta_path = f"{folder}/meta"
        self.matches = MatchStore(spark, f"{folder}/matches")
        self.accounts = AccountStore(spark, f"{folder}/accounts")
        self.histories = HistoryStore(
            spark, f"{folder}/history", settings.history_length
        )
        self.picks = MergeTable(spark, f"{folder}/picks", schemas.DUMP_PICKS)
        self._counts = MergeTable(
            spark, f"{folder}/pick_counts", schemas.PICK_COUNTS, meta.add_counts
        )

    def update(self, batch: str, tables: Tables) -> None:
        """Ingest new rows from `matches`, `match_lines`, `match_index` and `accounts`, any of which may be empty.

        Late-arriving documents are backfilled into stored histories without a new index entry. Every delivered
        line counts towards the meta. After an interruption, rerun the same batch before starting the next one.
        """
        lines = tables.read("match_lines")
        fields = self._settings.document_fields
        get_parsed_lines = memoize(
            lambda: dump.materialize_parsed_lines(lines, fields=fields)
        )
        fetched_batch = f"{batch}-fetched"
        dump_batch = f"{batch}-dump"

        def update_histories() -> None:
            self.matches.load(fetched_batch, tables.read("matches"))
            self.matches.merge_dump(dump_batch, get_parsed_lines())
            changed_ids = self.matches.changed_by(fetched_batch).union(
                self.matches.changed_by(dump_batch)
            )
            index = self.histories.relisted(tables.read("match_index"), changed_ids)
            self.histories.update(batch, index, self.matches.documents_of(index))

        run_concurrently(
            self._spark,
            update_histories,
            lambda: self._update_meta(batch, get_parsed_lines()),
            lambda: self.accounts.upsert(batch, tables.read("accounts")),
        )

    def _update_meta(self, batch: str, parsed_lines: DataFrame) -> None:
        self.picks.apply(batch, dump.build_pick_table(parsed_lines))
        self._counts.apply(
            batch, meta.count_picks(self.picks.changes(batch), "champion", "role")
        )
        files.write_parquet(
            meta.to_meta(self._counts.read(), self._settings.min_games), self.meta_path
        )
