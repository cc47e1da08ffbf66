"""Derived datasets shared by many queries."""

from collections.abc import Collection, Sequence
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pickwise.concurrency import run_concurrently
from pickwise.functions.times import timestamp_literal
from pickwise.jobs.builds import collect_recent_slots, load_match_documents
from pickwise.jobs.ranking import RankingPipeline
from pickwise.operators import (
    accounts,
    catalog,
    evaluation,
    history,
    picks,
    profiles,
    recommender,
)
from pickwise.session import size_session_for_input
from pickwise.settings import DEFAULTS, Settings
from pickwise.sources.schemas import PICK_COLUMNS
from pickwise.sources.scratch import materialize, scratch_path
from pickwise.sources.tables import Tables

# Per table, the timestamp column that records when a row became available.
_CUTOFF_COLUMNS = {"match_lines": "landed_at", "match_index": "match_ts"}


class Datasets(Tables):
    """Source tables and derived datasets. `before` is an exclusive cutoff for `match_lines` and `match_index`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        before: datetime | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, folder)
        self.before = before
        self.settings = settings

    @classmethod
    def sized_for(cls, spark: SparkSession, folder: str, *table_names: str) -> Self:
        """Create datasets in a session whose shuffle partition count scales with the size of the given tables."""
        return cls(
            size_session_for_input(spark, Tables(spark, folder).size(*table_names)),
            folder,
        )

    def read(
        self, name: str, pick_columns: Collection[str] = PICK_COLUMNS
    ) -> DataFrame:
        table = super().read(name, pick_columns)
        if self.before and name in _CUTOFF_COLUMNS:
            return table.filter(
                col(_CUTOFF_COLUMNS[name]) < timestamp_literal(self.before)
            )
        return table

    def output(self, label: str) -> str:
        """Return a new scratch path for a job's output."""
        return scratch_path(self.spark, label)

    def picks(self, *columns: str) -> DataFrame:
        """Return the picks of deduplicated matches, with at least the given columns. Bucketing avoids the shuffle."""
        return picks.flatten_picks(load_match_documents(self, self.settings, *columns))

    def careers(self, *columns: str, known: Sequence[str] = ()) -> DataFrame:
        """Return one pick per player and timestamped match: the lowest seat whose `known` columns are non-null."""
        timestamped_matches = self.matches("player_id", *known, *columns).filter(
            "match_ts IS NOT NULL"
        )
        return picks.select_first_picks(timestamped_matches, known)

    def later_matches(self, *columns: str) -> DataFrame:
        """Return match documents at or after the `before` cutoff, with the source fields of the given pick columns."""
        return self.matches(*columns).filter(
            col("match_ts") >= timestamp_literal(self.before)
        )

    def later_picks(self) -> DataFrame:
        """Return the player and champion of each pick at or after the `before` cutoff. May contain duplicates."""
        return picks.explode_picks(self.later_matches("player_id", "champion"))

    def history_matches(self, *extra_columns: str) -> DataFrame:
        """Return match documents with the source fields needed for histories and any extra pick columns."""
        return load_match_documents(
            self, self.settings, *history.SOURCE_COLUMNS, *extra_columns
        )

    def slots(self) -> DataFrame:
        """Return the latest matches of every player in the match index, including unusable ones."""
        return collect_recent_slots(self, self.settings)

    def history(self, *extra_columns: str) -> DataFrame:
        """Return the history of every player in the match index, with any extra pick columns."""
        match_index = self.read("match_index")
        matches = self.history_matches(*extra_columns)
        return history.build_history(
            match_index, matches, self.settings.history_length, extra_columns
        )

    def pools(self) -> DataFrame:
        """Return every player's pool of recently played champions."""
        return profiles.summarize_history(self.history()).select("player_id", "pool")

    def ranking(self) -> RankingPipeline:
        """Create the ranking pipeline for the curated catalog."""
        return RankingPipeline(self.read("champions"), self.settings)

    def profiles(self) -> DataFrame:
        """Build every player's profile using the curated catalog."""
        return self.ranking().profiles(history.to_history(self.slots()))

    def offers(self) -> DataFrame:
        """Build the offers the recommender ranks. The meta is materialized eagerly so that its size is known."""
        meta = materialize(self.ranking().meta(self.read("match_lines")), "meta")
        return recommender.build_offers(meta, self.read("champions"))

    def recommender_inputs(self, *extra_columns: str) -> list[DataFrame]:
        """Concurrently build materialized profiles (with any extra columns, such as `adopted`) and offers."""

        def materialize_profiles() -> DataFrame:
            profiles_df = self.profiles()
            if "adopted" in extra_columns:
                profiles_df = evaluation.with_adoptions(profiles_df, self.later_picks())
            columns = ["player_id", *recommender.PROFILE_COLUMNS, *extra_columns]
            return materialize(profiles_df.select(*columns), "profiles")

        return run_concurrently(self.spark, materialize_profiles, self.offers)

    def recommendations(self) -> DataFrame:
        """Compute every player's recommendations directly from the match store."""
        return self.ranking().recommend(*self.recommender_inputs())

    def requests(self) -> DataFrame:
        """Return every request, resolved to a player where possible."""
        return accounts.resolve_handles(self.read("lookups"), self.read("accounts"))

    def aliases(self) -> DataFrame:
        """Build and materialize the lookup table from champion alias to images."""
        return materialize(
            catalog.build_alias_index(catalog.build_assets(self.read("catalog_docs"))),
            "aliases",
        )
