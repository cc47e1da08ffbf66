"""Resumable full refresh that rebuilds every dataset, from raw inputs to published reports."""

import hashlib
import logging
import time
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from pickwise.concurrency import memoize, run_concurrently
from pickwise.jobs import builds
from pickwise.jobs.ranking import RankingPipeline
from pickwise.operators import accounts, history, reports
from pickwise.operators.joins import HotKeys
from pickwise.settings import DEFAULTS, Settings
from pickwise.sources import files, schemas
from pickwise.sources.folders import Folder
from pickwise.sources.scratch import materialize
from pickwise.sources.tables import Tables

logger = logging.getLogger(__name__)

# Datasets within a stage are built concurrently, from the input tables and the outputs of earlier stages.
DATASET_STAGES = (
    ("catalog", "assets", "meta", "history"),
    ("recommendations", "rejected_requests"),
    ("reports",),
)
DATASETS = tuple(dataset for stage in DATASET_STAGES for dataset in stage)


class RefreshJob:
    """Publishes each of `DATASETS` under `output_folder`, overwriting the previous version.

    A dataset is complete only once its marker exists under `_runs`, and the marker is written after the data.
    An incomplete run is resumed unless the inputs or settings have changed since it started.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        output_folder: str,
        settings: Settings = DEFAULTS,
    ) -> None:
        self._spark = spark
        self._tables = Tables(spark, input_folder)
        self._output = output_folder
        self._settings = settings
        self._profiles = memoize(self._store_profiles)
        self._requests = memoize(self._store_requests)
        self._hot_players = memoize(lambda: HotKeys(self._requests(), ["player_id"]))
        self._fresh_history: DataFrame | None = None

    def run(self) -> DataFrame:
        """Build the current run's remaining datasets and return the number of `records` per `dataset`."""
        self._tables.check_schemas()
        run_folder = self._current_run()
        markers = run_folder.names()
        if completed := [name for name in DATASETS if name in markers]:
            logger.info("Resuming a run that has published %s", ", ".join(completed))
        for stage in DATASET_STAGES:
            steps = [
                partial(self._build_and_mark, name, run_folder)
                for name in stage
                if name not in markers
            ]
            run_concurrently(self._spark, *steps)
        return reduce(DataFrame.union, map(self._count, DATASETS))

    def build(self, dataset: str) -> None:
        """Build and publish a single dataset."""
        tables = self._tables
        settings = self._settings
        path = self.path(dataset)
        match dataset:
            case "catalog":
                inputs = map(
                    tables.read, ("catalog_versions", "catalog_docs", "lane_rules")
                )
                builds.publish_catalog(*inputs, path)
            case "assets":
                docs = tables.read("catalog_docs")
                builds.publish_assets(
                    docs, path, settings.asset_version, settings.asset_base_url
                )
            case "meta":
                files.write_parquet(
                    self._ranking().meta(tables.read("match_lines")), path
                )
            case "history":
                slots = builds.write_history(
                    builds.collect_recent_slots(tables, settings),
                    path,
                    self.path("skipped_matches"),
                )
                self._fresh_history = history.to_history(slots)
            case "recommendations":
                offers = self._ranking().offers(self.read("meta"))
                files.write_parquet(
                    self._ranking().recommend(self._profiles(), offers), path
                )
            case "rejected_requests":
                unserved = reports.find_unserved_requests(
                    self._requests(), self._profiles(), self._hot_players()
                )
                files.write_parquet(unserved, path)
            case "reports":
                inputs = (
                    self._requests(),
                    self._profiles(),
                    self.read("recommendations"),
                )
                champions = tables.read("champions")
                assets_path = self.path("assets")
                builds.publish_reports(
                    *inputs, champions, assets_path, path, self._hot_players()
                )
            case _:
                raise ValueError(f"Unknown dataset {dataset!r}")

    def read(self, dataset: str) -> DataFrame:
        """Read a published dataset. History written by this run is reused to avoid re-parsing its CSV."""
        if dataset == "history" and self._fresh_history is not None:
            return self._fresh_history
        readers = {
            "catalog": files.read_catalog_csv,
            "assets": files.read_assets,
            "meta": files.read_meta,
            "history": files.read_history_csv,
            "recommendations": files.read_recommendations,
            "rejected_requests": files.read_rejected_requests,
            "reports": files.read_reports,
        }
        return readers[dataset](self._spark, self.path(dataset))

    def path(self, dataset: str) -> str:
        """Return the output path of a dataset."""
        return f"{self._output}/{dataset}"

    def _count(self, dataset: str) -> DataFrame:
        return self.read(dataset).selectExpr(
            f"'{dataset}' AS dataset", "count(*) AS records"
        )

    def _ranking(self) -> RankingPipeline:
        return RankingPipeline(self._tables.read("champions"), self._settings)

    def _store_profiles(self) -> DataFrame:
        return materialize(self._ranking().profiles(self.read("history")), "profiles")

    def _store_requests(self) -> DataFrame:
        resolved = accounts.resolve_handles(
            self._tables.read("lookups"), self._tables.read("accounts")
        )
        return materialize(resolved, "requests")

    def _build_and_mark(self, dataset: str, run_folder: Folder) -> None:
        start_time = time.monotonic()
        self.build(dataset)
        run_folder.mark(dataset)
        logger.info(
            "Published %s in %.1f s", self.path(dataset), time.monotonic() - start_time
        )

    def _current_run(self) -> Folder:
        inputs = [
            Folder(self._spark, self._tables.path(name))
            for name in schemas.INPUT_TABLES
        ]
        if (
            matches_path := self._settings.bucketed_matches
            or self._settings.match_store
        ):
            inputs.append(Folder(self._spark, matches_path))
        state = (
            self._tables.folder,
            self._settings,
            [(table.size(), table.modified_at()) for table in inputs],
        )
        fingerprint = hashlib.sha256(repr(state).encode()).hexdigest()[:16]
        runs = Folder(self._spark, self.path("_runs")).names()
        if runs and runs[-1].endswith(fingerprint):
            latest_run = Folder(self._spark, self.path(f"_runs/{runs[-1]}"))
            if set(DATASETS) - set(latest_run.names()):
                return latest_run
        new_run = Folder(self._spark, self.path(f"_runs/{len(runs):08d}-{fingerprint}"))
        new_run.mark("started")
        return new_run
