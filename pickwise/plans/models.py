"""Queries that fit and apply models. Predictive models are trained only on data before the cutoff."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pickwise.concurrency import run_concurrently
from pickwise.functions.times import timestamp_literal
from pickwise.models import (
    draft,
    embeddings,
    playstyles,
    ratings,
    roles,
    score_weights,
    strength,
)
from pickwise.models.latent_factors import LatentFactorModel
from pickwise.models.switch_rank import compute_switch_rank
from pickwise.models.tuning import GridSearch
from pickwise.operators import meta, recommender, teams
from pickwise.plans.datasets import Datasets
from pickwise.rules import COUNTERS, CUTOFF, FEATURES
from pickwise.sources import files
from pickwise.sources.scratch import materialize


def player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player ratings from ranked results in weekly steps, adjusting for teammates and opponents.

    The initial rating is 1500. Only matches with a timestamp, ten distinct players and five winners are used.
    """
    return ratings.compute_player_ratings(
        Datasets(spark, data_dir).matches("game_mode", "player_id", "win")
    )


def meta_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a separate meta for each rating bucket of ranked play, since win rates can vary with skill.

    Matches are assigned to 50-point buckets by the mean final rating of their ten players. No minimum-games
    threshold is applied.
    """
    matches_df = Datasets(spark, data_dir).matches(
        "game_mode", "player_id", "champion", "role", "win"
    )
    return ratings.meta_by_rating(matches_df, player_ratings(spark, data_dir))


def champion_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each champion's strength per role, adjusted for the opponents it faced.

    Uses a Bradley-Terry model: a champion of strength s beats one of strength t with probability s / (s + t).
    """
    matches_df = Datasets(spark, data_dir).matches("champion", "role", "win")
    return strength.fit_champion_strength(teams.lane_matchups(matches_df))


def champion_switch_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank champions by players' transitions between them, as an alternative to raw popularity.

    `pull` sums to 1 over all champions in the histories.
    """
    return compute_switch_rank(Datasets(spark, data_dir).history())


def learn_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn score weights from the candidates players later adopted, as an alternative to hand-tuned weights.

    Returns one row per logistic regression coefficient, including the intercept.
    """
    data = Datasets(spark, data_dir, before=CUTOFF)
    return _train_weights(data, data.output("score-weights"))


def recommend_latent_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three unplayed champions per player using a latent factor model trained on play counts only.

    The model is trained on histories as of the cutoff, so later matches can be used for evaluation.
    """
    data = Datasets(spark, data_dir, before=CUTOFF)
    return _train_tastes(data, data.output("taste-model"))


def playstyle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each player to one of six play style clusters, instead of fixed low, medium and high buckets.

    Clusters are fitted with k-means on the four mean features. Players with a missing mean are excluded.
    """
    data = Datasets(spark, data_dir)
    return _train_playstyles(data, data.output("playstyles"))


def draft_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict team 100's win probability from the draft for each ranked match since the cutoff.

    The model is trained on earlier matches only, so comparing `probability` to `won` is an out-of-sample test.
    """
    data = Datasets(spark, data_dir, before=CUTOFF)
    return _train_drafts(data, data.output("draft-model"))


def impute_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a role for every pick outside the training set, including picks with no role.

    The model is trained on picks before the cutoff, using only champion, duration and counters as features.
    """
    data = Datasets(spark, data_dir, before=CUTOFF)
    return _train_roles(data, data.output("role-model"))


def champion_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit champion embeddings on pick sequences and use them to impute missing or all-zero catalog features.

    Returns one row per champion in the matches or the catalog. The `contexts` count indicates how reliable
    an `estimated` row is.
    """
    data = Datasets(spark, data_dir)
    embeddings_df = embeddings.fit_champion_embeddings(
        data.careers("game_mode", known=["champion"])
    )
    imputed_df = embeddings.impute_features(embeddings_df, data.read("champions"))
    vector_exprs = [
        f"get(vector, {dim}) AS vector_{dim}" for dim in range(embeddings.DIMENSIONS)
    ]
    return imputed_df.selectExpr(
        "champion",
        "coalesce(contexts, 0) AS contexts",
        *FEATURES,
        "estimated",
        *vector_exprs,
    )


def tune_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over history length, threshold, roles and weights, scored by post-cutoff adoption.

    Half of the players are used to select the `is_best` row; `holdout_hit_rate` is measured on the other half.
    """
    data = Datasets(spark, data_dir, before=CUTOFF)
    grid_search = GridSearch()
    champions_df = data.read("champions")
    matches_df = data.history_matches()
    profiles_df, pick_counts_df = run_concurrently(
        spark,
        lambda: grid_search.profiles(
            data.read("match_index"), matches_df, champions_df, data.later_picks()
        ),
        lambda: materialize(
            meta.count_picks_from_lines(data.read("match_lines")), "pick-counts"
        ),
    )
    return grid_search.evaluate(profiles_df, pick_counts_df, champions_df)


def _train_weights(data: Datasets, path: str) -> DataFrame:
    candidates_df = recommender.build_rankable_candidates(
        *data.recommender_inputs("adopted")
    )
    return score_weights.fit_score_weights(candidates_df, path)


def _train_tastes(data: Datasets, path: str) -> DataFrame:
    return LatentFactorModel.train(data.history(), path).recommend(
        data.settings.recommendations
    )


def _train_playstyles(data: Datasets, path: str) -> DataFrame:
    features_df = materialize(
        data.profiles().select("player_id", *FEATURES).dropna(), "points"
    )
    playstyles.save_centers(data.spark, playstyles.fit_centers(features_df), path)
    return playstyles.assign_styles(
        features_df, playstyles.load_centers(data.spark, path)
    ).drop(*FEATURES)


def _train_drafts(data: Datasets, path: str) -> DataFrame:
    matches_df = data.matches("game_mode", "champion", "team", "win")
    drafts_df = materialize(draft.extract_complete_drafts(matches_df), "drafts")
    is_before_cutoff = col("match_ts") < timestamp_literal(data.before)
    model = draft.train(drafts_df.filter(is_before_cutoff), path)
    return draft.predict(model, drafts_df.filter(~is_before_cutoff)).select(
        "match_id", "won", "probability"
    )


def _train_roles(data: Datasets, path: str) -> DataFrame:
    train_df, inference_df = roles.split_picks(
        data.matches("champion", "role", "duration", *COUNTERS), data.before
    )
    predictions_df = roles.predict(
        files.write_parquet(roles.train(train_df), path), inference_df
    )
    return predictions_df.selectExpr(
        "match_id", "seat", "role AS known_role", "predicted_role"
    )


# Trainers by model name. Each fits on the data before its cutoff, saves the model to a path, and applies it.
TRAINERS: dict[str, Callable[[Datasets, str], DataFrame]] = {
    "score-weights": _train_weights,
    "tastes": _train_tastes,
    "playstyles": _train_playstyles,
    "drafts": _train_drafts,
    "roles": _train_roles,
}
