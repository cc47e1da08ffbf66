"""Grid search over the recommender's hyperparameters, evaluated against players' later picks."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, map_from_arrays, struct

from pickwise.functions.numbers import hash_to_unit_interval
from pickwise.functions.scoring import weighted_score_sql
from pickwise.operators.evaluation import with_adoptions
from pickwise.operators.history import build_history
from pickwise.operators.meta import to_meta
from pickwise.operators.profiles import build_profiles
from pickwise.operators.recommender import (
    PROFILE_COLUMNS,
    build_offers,
    shortlist_candidates,
)
from pickwise.operators.relational import build_dimension_grid, exprs
from pickwise.rules import (
    DEFAULT_WEIGHTS,
    FAVORITE_ROLES,
    HISTORY_LENGTH,
    MIN_GAMES,
    RECOMMENDATIONS,
    SCORE_TERMS,
    Weights,
)
from pickwise.sources.scratch import materialize

_WEIGHT_PRESETS = {
    "default": DEFAULT_WEIGHTS,
    "style_first": Weights(
        similarity=1.6, win_rate=0.1, popularity=0.1, difficulty_fit=0.1
    ),
    "popularity_first": Weights(
        similarity=0.2, win_rate=0.1, popularity=0.2, difficulty_fit=0.05
    ),
}
_PROFILE_KEY = ("player_id", "history_length")
_GRID_KEY = ("history_length", "min_games", "role_count", "setting")


@dataclass(frozen=True)
class GridSearch:
    """Evaluates every combination of the given hyperparameters in one pass over the candidates.

    All combinations are scored on the same players: those who later picked a champion outside their longest history.
    Half are used to select the best combination, and the other half are held out for an unbiased hit rate.
    """

    history_lengths: tuple[int, ...] = (20, HISTORY_LENGTH)
    min_games: tuple[int, ...] = (25, MIN_GAMES)
    role_counts: tuple[int, ...] = (1, FAVORITE_ROLES)
    weightings: Mapping[str, Weights] = field(default_factory=_WEIGHT_PRESETS.copy)

    def profiles(
        self,
        index: DataFrame,
        matches: DataFrame,
        champions: DataFrame,
        later_picks: DataFrame,
    ) -> DataFrame:
        """Build and materialize one profile per evaluated player and history length."""
        longest_history = build_history(
            index, matches, max(self.history_lengths), ["recency"]
        )
        histories = longest_history.withColumn(
            "history_length", explode(lit(list(self.history_lengths)))
        )
        histories = histories.filter("recency <= history_length")
        profiles = build_profiles(
            histories, champions, _PROFILE_KEY, max(self.role_counts)
        )
        shared_adoptions = "first(adopted) OVER (PARTITION BY player_id ORDER BY history_length DESC) AS adopted"
        eval_profiles = (
            with_adoptions(profiles, later_picks)
            .selectExpr(*_PROFILE_KEY, *PROFILE_COLUMNS, shared_adoptions)
            .filter("size(adopted) > 0")
            .withColumn("is_holdout", hash_to_unit_interval("player_id") < 0.5)
        )
        return materialize(eval_profiles, "profiles")

    def evaluate(
        self, profiles: DataFrame, pick_counts: DataFrame, champions: DataFrame
    ) -> DataFrame:
        """Return the `hit_rate` and `holdout_hit_rate` of each combination, flagging the best with `is_best`.

        `pick_counts` is the materialized output of `count_picks_from_lines`.
        """
        offers = build_offers(to_meta(pick_counts, min(self.min_games)), champions)
        player_counts = profiles.filter(
            f"history_length = {max(self.history_lengths)}"
        ).selectExpr(
            "struct(count_if(NOT is_holdout) AS players, count_if(is_holdout) AS holdout_players)"
        )
        results = (
            self._combinations(profiles)
            .join(self._hits(profiles, offers), list(_GRID_KEY), "left")
            .fillna(0)
            .withColumn("audience", player_counts.scalar())
            .selectExpr(
                "*",
                "audience.*",
                "try_divide(hits, audience.players) AS hit_rate",
                "try_divide(holdout_hits, audience.holdout_players) AS holdout_hit_rate",
            )
        )
        results = materialize(results.drop("audience"), "tuning")
        sort_key = struct(-col("hits"), *_GRID_KEY)
        is_best = sort_key == results.select(F.min(sort_key)).scalar()
        return results.withColumn("is_best", is_best).withColumnRenamed(
            "setting", "weighting"
        )

    def _combinations(self, profiles: DataFrame) -> DataFrame:
        weights = map_from_arrays(
            lit(list(self.weightings)),
            lit([[*map(float, row)] for row in self.weightings.values()]),
        )[col("setting")]
        return build_dimension_grid(
            profiles.sparkSession,
            history_length=self.history_lengths,
            min_games=self.min_games,
            role_count=self.role_counts,
            setting=list(self.weightings),
        ).withColumns(
            {f"{term}_weight": weights[index] for index, term in enumerate(SCORE_TERMS)}
        )

    def _hits(self, profiles: DataFrame, offers: DataFrame) -> DataFrame:
        """Count, per combination, the players who adopted at least one of its recommendations.

        Game thresholds and role counts only filter candidates, so they can share one sort per weighting: a
        candidate's rank is the running count of eligible candidates.
        """
        scores = {
            name: weighted_score_sql(weights)
            for name, weights in self.weightings.items()
        }
        always_eligible = _eligibility_sql(max(self.min_games), min(self.role_counts))
        score_window = f"OVER (PARTITION BY {', '.join(_PROFILE_KEY)}, setting ORDER BY score DESC, champion, role)"
        ranks = ", ".join(
            f"struct({min_games}, {role_count}, count_if({_eligibility_sql(min_games, role_count)}) {score_window})"
            for min_games, role_count in product(self.min_games, self.role_counts)
        )
        return (
            shortlist_candidates(
                profiles,
                offers,
                scores,
                RECOMMENDATIONS,
                _PROFILE_KEY,
                among=always_eligible,
            )
            .withColumn("is_hit", expr("array_contains(adopted, champion)"))
            .selectExpr("*", f"array({ranks}) AS ranks")
            .filter("is_hit")
            .selectExpr("*", "inline(ranks) AS (min_games, role_count, rank)")
            .filter(
                f"{_eligibility_sql('min_games', 'role_count')} AND rank <= {RECOMMENDATIONS}"
            )
            .select("player_id", "is_holdout", *_GRID_KEY)
            .distinct()
            .groupBy(*_GRID_KEY)
            .agg(
                *exprs(
                    "count_if(NOT is_holdout) AS hits",
                    "count_if(is_holdout) AS holdout_hits",
                )
            )
        )


def _eligibility_sql(min_games: int | str, role_count: int | str) -> str:
    return f"games > {min_games} AND role_rank <= {role_count}"
