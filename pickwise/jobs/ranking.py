"""Recommendation pipeline shared by all jobs, configured with a champion catalog and settings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pickwise.operators import meta, recommender
from pickwise.operators.history import repartition_by_player
from pickwise.operators.profiles import build_profiles
from pickwise.operators.spelling import normalize_champion_names
from pickwise.settings import DEFAULTS, Settings


@dataclass(frozen=True)
class RankingPipeline:
    """Builds offers from dump lines and profiles from match histories, then combines them into recommendations."""

    champions: DataFrame
    settings: Settings = DEFAULTS

    def meta(self, lines: DataFrame) -> DataFrame:
        """Compute the meta from raw dump lines. Name normalization, if enabled, runs before the `min_games` filter."""
        return meta.to_meta(
            self._merge_spellings(meta.count_picks_from_lines(lines)),
            self.settings.min_games,
        )

    def offers(self, stored_meta: DataFrame) -> DataFrame:
        """Build the recommendation candidates. The stored meta may contain unnormalized champion names."""
        if self.settings.normalize_names:
            counts = stored_meta.selectExpr(
                "*", "bigint(rint(win_rate * games)) AS wins"
            )
            stored_meta = meta.to_meta(self._merge_spellings(counts), min_games=0)
        return recommender.build_offers(stored_meta, self.champions)

    def profiles(self, history: DataFrame, *extras: str) -> DataFrame:
        """Build one profile per player in `history`, including any additional SQL aggregates in `extras`."""
        if self.settings.normalize_names:
            history = normalize_champion_names(history, self.champions)
        role_count = self.settings.favorite_roles
        return build_profiles(
            repartition_by_player(history),
            self.champions,
            role_count=role_count,
            extras=extras,
        )

    def recommend(self, profiles: DataFrame, offers: DataFrame) -> DataFrame:
        """Return the ranked recommendations for each profile."""
        settings = self.settings
        return recommender.recommend(
            profiles,
            offers,
            settings.recommendations,
            settings.weights,
            settings.distinct_champions,
        )

    def _merge_spellings(self, counts: DataFrame) -> DataFrame:
        return (
            meta.add_counts(normalize_champion_names(counts, self.champions))
            if self.settings.normalize_names
            else counts
        )
