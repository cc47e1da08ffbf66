"""Build reports for user-entered handles from the match store or from stored histories."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pickwise.concurrency import memoize, run_concurrently
from pickwise.jobs.builds import collect_recent_slots, publish_reports, write_history
from pickwise.jobs.ranking import RankingPipeline
from pickwise.jobs.serving import ServingStores
from pickwise.operators import accounts, history, reports
from pickwise.operators.joins import HotKeys, prefilter
from pickwise.settings import DEFAULTS, Settings
from pickwise.sources import files
from pickwise.sources.scratch import materialize
from pickwise.sources.tables import Tables


def create_single_lookup(spark: SparkSession, handle: str) -> DataFrame:
    """Create a lookups DataFrame containing a single request."""
    return spark.range(1, numPartitions=1).select(
        col("id").alias("request_id"), lit(handle).alias("handle")
    )


class RequestBatch:
    """Resolves a batch of lookups to players and builds histories and profiles for those players only.

    If provided, `champions` overrides the curated catalog in `tables`.
    """

    # Additional aggregates over each player's history, and additional profile columns to include in reports.
    _EXTRAS: tuple[str, ...] = ()
    _DETAILS: tuple[str, ...] = ()

    def __init__(
        self,
        lookups: DataFrame,
        tables: Tables,
        settings: Settings = DEFAULTS,
        champions: DataFrame | None = None,
    ) -> None:
        self._lookups = lookups
        self._tables = tables
        self._ranking = RankingPipeline(
            tables.read("champions") if champions is None else champions, settings
        )
        self._resolved: Callable[[], DataFrame] = memoize(
            lambda: materialize(self._resolve(), "requests")
        )

    def publish_history(self, folder: str) -> DataFrame:
        """Write `history`, `skipped_matches` and `rejected_requests`.

        Returns the history with each player's number of `requests`.
        """
        unresolved = self._resolved().filter("status <> 'ok'")
        slots, _ = run_concurrently(
            self._tables.spark,
            lambda: write_history(
                self._slots(), f"{folder}/history", f"{folder}/skipped_matches"
            ),
            lambda: files.write_parquet(unresolved, f"{folder}/rejected_requests"),
        )
        return history.to_history(slots, "requests")

    def profiles(self, published_history: DataFrame | None = None) -> DataFrame:
        """Materialize profiles for at least the requested players, using `published_history` if provided."""
        if published_history is None:
            return materialize(
                self._ranking.profiles(self._history(), *self._EXTRAS), "profiles"
            )
        filtered_history = prefilter(published_history, self._resolved(), "player_id")
        return materialize(self._ranking.profiles(filtered_history), "profiles")

    def publish_reports(
        self, profiles: DataFrame, meta_path: str, assets_path: str, folder: str
    ) -> DataFrame:
        """Write `reports` and `rejected_requests` from the published meta and assets, and return the reports."""
        spark = self._tables.spark
        ranking = self._ranking
        resolved = self._resolved()
        get_hot_keys = memoize(lambda: HotKeys(resolved, ["player_id"]))

        def write_reports() -> DataFrame:
            recs = ranking.recommend(
                profiles, ranking.offers(files.read_meta(spark, meta_path))
            )
            path = f"{folder}/reports"
            hot_keys = get_hot_keys()
            return publish_reports(
                resolved,
                profiles,
                recs,
                ranking.champions,
                assets_path,
                path,
                hot_keys,
                self._DETAILS,
            )

        def write_rejected_requests() -> DataFrame:
            unserved = reports.find_unserved_requests(
                resolved, profiles, get_hot_keys()
            )
            return files.write_parquet(unserved, f"{folder}/rejected_requests")

        return run_concurrently(spark, write_reports, write_rejected_requests)[0]

    def _resolve(self) -> DataFrame:
        return accounts.resolve_handles(self._lookups, self._tables.read("accounts"))

    def _history(self) -> DataFrame:
        return history.to_history(self._slots())

    def _slots(self) -> DataFrame:
        return collect_recent_slots(
            self._tables, self._ranking.settings, self._resolved()
        )


class StoreBackedRequestBatch(RequestBatch):
    """Serves a batch of lookups from the `accounts` and `history` stores under the `stores` path.

    Does not read the account log, match index or match documents. Only current handles of open accounts resolve.
    Each report also includes `player_id`, `history_games` and `recovered_games` (games recovered from a dump).
    """

    _EXTRAS = (reports.HISTORY_GAMES, "int(count_if(recovered)) AS recovered_games")
    _DETAILS = ("player_id", "history_games", "recovered_games")

    def __init__(
        self,
        lookups: DataFrame,
        stores: str,
        tables: Tables,
        settings: Settings = DEFAULTS,
        champions: DataFrame | None = None,
    ) -> None:
        super().__init__(lookups, tables, settings, champions)
        self._stores = ServingStores(tables.spark, stores, settings)

    def _resolve(self) -> DataFrame:
        requests = accounts.deduplicate_requests(self._lookups)
        return accounts.match_owners(
            requests, self._owners(), HotKeys(self._lookups, ["handle"])
        )

    def _owners(self) -> DataFrame:
        return self._stores.accounts.owners()

    def _history(self) -> DataFrame:
        return self._stores.histories.histories_of(self._resolved(), "recovered")


class StoreBackedRequest(StoreBackedRequestBatch):
    """Serves a single handle, reading only one partition from each of the two stores."""

    def __init__(
        self,
        handle: str,
        stores: str,
        tables: Tables,
        settings: Settings = DEFAULTS,
        champions: DataFrame | None = None,
    ) -> None:
        super().__init__(
            create_single_lookup(tables.spark, handle),
            stores,
            tables,
            settings,
            champions,
        )
        self._handle = handle

    def _owners(self) -> DataFrame:
        return self._stores.accounts.owner_of(self._handle)

    def _history(self) -> DataFrame:
        return self._stores.histories.history_of(
            self._resolved().first().player_id or "", "recovered"
        )
