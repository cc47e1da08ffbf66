"""Queries that generate, format and evaluate recommendations."""

from pyspark.sql import DataFrame, SparkSession

from pickwise.concurrency import run_concurrently
from pickwise.jobs import builds
from pickwise.jobs.refresh import RefreshJob
from pickwise.jobs.requests import RequestBatch, StoreBackedRequestBatch
from pickwise.jobs.serving import ServingStores
from pickwise.jobs.stores import ServingTable
from pickwise.operators import (
    advice,
    coplay,
    evaluation,
    meta,
    point_in_time,
    recommender,
    reports,
    teams,
)
from pickwise.operators.accounts import latest_answers, filter_open_accounts
from pickwise.operators.history import to_history
from pickwise.operators.picks import flatten_picks
from pickwise.plans.datasets import Datasets
from pickwise.rules import CUTOFF
from pickwise.settings import Settings
from pickwise.sources import files
from pickwise.sources.scratch import materialize


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each player's top three unplayed champions in their two favorite roles, from published files.

    The score is a weighted combination of profile similarity, win rate, popularity and difficulty fit. A
    champion can appear in both roles. Players with no profile or no candidates are omitted.
    """
    data = Datasets(spark, data_dir)
    history_path, catalog_path, meta_path = map(
        data.output, ("history", "catalog", "meta")
    )
    run_concurrently(
        spark,
        lambda: files.write_csv(to_history(data.slots()), history_path),
        lambda: files.write_csv(data.read("champions"), catalog_path),
        lambda: builds.publish_meta(spark, data.path("match_lines"), meta_path),
    )
    return builds.recommend_from_files(
        files.read_history_csv(spark, history_path), catalog_path, meta_path
    )


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidates for each player, with the score components that explain the ranking.

    Candidates that cannot be scored are kept, with nulls in the missing components.
    """
    score_cols = ["distance", "similarity", "popularity", "difficulty_fit", "score"]
    candidates_df = recommender.score_candidates(
        *Datasets(spark, data_dir).recommender_inputs()
    )
    return candidates_df.select(
        "player_id", "champion", "role", "win_rate", "games", *score_cols
    )


def recommend_distinct_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three distinct champions per player, so that no champion fills two slots.

    Candidates are deduplicated by champion, keeping the higher-scoring role.
    """
    return Datasets(
        spark, data_dir, settings=Settings(distinct_champions=True)
    ).recommendations()


def recommend_normalized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend with champion names normalized to the catalog, so punctuation and case cannot break joins.

    Names are normalized in both the dump and the histories. Spelling variants are merged before the meta's
    minimum-games threshold is applied.
    """
    return Datasets(
        spark, data_dir, settings=Settings(normalize_names=True)
    ).recommendations()


def recommend_by_coplay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unplayed champions by item-based collaborative filtering, which needs no catalog features.

    Each played champion adds its similarity to the scores of its ten nearest neighbors. Roles are ignored.
    """
    pools_df = materialize(Datasets(spark, data_dir).pools(), "pools")
    return coplay.recommend_by_coplay(
        pools_df, materialize(coplay.find_champion_neighbors(pools_df), "neighbors")
    )


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three distinct champions per player, falling back to the tier list for unfilled slots.

    Covers every player with an open account or a profile.
    `source` is 'personal' or 'tier_list'. New players get the top entries of the tier list.
    """
    data = Datasets(spark, data_dir)
    profiles_df, offers_df = data.recommender_inputs()
    personalized_df = recommender.recommend(
        profiles_df, offers_df, distinct_champions=True
    )
    latest_accounts_df = latest_answers(
        data.read("accounts").selectExpr("*", "seen_at AS first_seen")
    )
    players_df = (
        filter_open_accounts(latest_accounts_df)
        .select("player_id")
        .union(profiles_df.select("player_id"))
    )
    return advice.with_fallback(
        players_df, profiles_df, personalized_df, meta.tier_list(offers_df)
    )


def recommend_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three bans per player: the opponents that most reliably beat their most played champion.

    `threat` is a conservative estimate of that champion's loss rate in the lane matchup for the player's role.
    """
    data = Datasets(spark, data_dir)
    counter_picks_df = advice.find_worst_opponents(
        teams.lane_matchups(data.matches("champion", "role", "win"))
    )
    return advice.suggest_bans(
        data.history(), materialize(counter_picks_df, "counters")
    )


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each recommendation with the most similar recently played champion ('because you play ...').

    Similarity is measured by distance between catalog features. Ties go to the most played champion.
    """
    data = Datasets(spark, data_dir)
    profiles_df, offers_df = data.recommender_inputs("played")
    return advice.with_closest_played_champion(
        recommender.recommend(profiles_df, offers_df),
        profiles_df,
        data.read("champions"),
    )


def recommendation_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each recommendation for display, with its splash image and cleaned tags.

    Cards are kept even if an image or tag is missing.
    """
    data = Datasets(spark, data_dir)
    recommendations_df, aliases_df = run_concurrently(
        spark, data.recommendations, data.aliases
    )
    return reports.recommendation_cards(
        reports.format_recommendations(
            recommendations_df, data.read("champions"), aliases_df
        )
    )


def player_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a JSON report for each request and return one row per request and recommendation.

    A report with no recommendations yields a single row with rank 0. Requests with an invalid handle, an
    unknown account or an empty history are stored as rejected instead.
    """
    data = Datasets(spark, data_dir)
    meta_path = data.output("meta")
    assets_path = data.output("assets")
    request_batch = RequestBatch(data.read("lookups"), data)
    profiles_df, *_ = run_concurrently(
        spark,
        request_batch.profiles,
        lambda: builds.publish_meta(spark, data.path("match_lines"), meta_path),
        lambda: builds.publish_assets(data.read("catalog_docs"), assets_path),
    )
    reports_df = request_batch.publish_reports(
        profiles_df, meta_path, assets_path, data.output("answers")
    )
    return reports.flatten_reports(reports_df)


def report_from_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a report for each request from the serving stores, which include matches recovered from the dump.

    The output extends `player_report` with the player, their `history_games` and how many of those are
    `recovered_games`. Only the current handle of an open account is resolved.
    """
    data = Datasets.sized_for(spark, data_dir, "matches", "match_lines", "match_index")
    stores_dir = data.output("stores")
    assets_path = data.output("assets")
    stores = ServingStores(data.spark, stores_dir)
    run_concurrently(
        spark,
        lambda: stores.update("all", data),
        lambda: builds.publish_assets(data.read("catalog_docs"), assets_path),
    )
    request_batch = StoreBackedRequestBatch(data.read("lookups"), stores_dir, data)
    reports_df = request_batch.publish_reports(
        request_batch.profiles(), stores.meta_path, assets_path, data.output("answers")
    )
    return reports.flatten_reports(reports_df)


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh from raw inputs to published reports and return the record count of each dataset.

    Downstream stages read the published output of upstream stages. An interrupted run resumes at the first
    incomplete stage.
    """
    return RefreshJob(
        spark, data_dir, Datasets(spark, data_dir).output("published")
    ).run()


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change feed between the recommendations as of the cutoff and those built from all data.

    Each row is 'added', 'dropped' or 'moved'; score-only changes are ignored. `now_played` flags
    recommendations dropped because the player has since played the champion.
    """
    data_before_cutoff = Datasets(spark, data_dir, before=CUTOFF)
    data = Datasets(spark, data_dir)
    serving_table = ServingTable(spark, data.output("serving"))
    _, (profiles_df, offers_df) = run_concurrently(
        spark,
        lambda: serving_table.replace("early", data_before_cutoff.recommendations()),
        data.recommender_inputs,
    )
    serving_table.replace("late", recommender.recommend(profiles_df, offers_df))
    return serving_table.publish_feed("late", profiles_df)


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ablation that disables each score component to measure its effect on the recommendations.

    Returns one row per setting, compared with the default by top recommendations changed and slots retained.
    """
    return evaluation.weight_sensitivity(
        *Datasets(spark, data_dir).recommender_inputs()
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure popularity bias by comparing each champion's share of recommendations and of recent picks.

    Returns one row per catalog champion, including those that are never recommended.
    """
    data = Datasets(spark, data_dir)
    profiles_df, offers_df = data.recommender_inputs("played")
    recommendations_df = recommender.recommend(profiles_df, offers_df)
    return evaluation.recommendation_exposure(
        recommendations_df, profiles_df, data.read("champions")
    )


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest adoption of the recommendations made at the cutoff against a most-popular baseline.

    Returns one row per method and list length. Only players who had a candidate and later played a new
    champion are evaluated.
    """
    return evaluation.backtest(
        *Datasets(spark, data_dir, before=CUTOFF).recommender_inputs("adopted")
    )


def recommendation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare players' post-cutoff results on recommended, previously played and other new champions.

    Players self-select which champions to try, so differences are suggestive and do not prove a causal effect.
    """
    data = Datasets(spark, data_dir, before=CUTOFF)
    profiles_df, offers_df = data.recommender_inputs()
    later_picks_df = flatten_picks(data.later_matches("player_id", "champion", "win"))
    return evaluation.recommendation_outcomes(
        profiles_df, recommender.recommend(profiles_df, offers_df), later_picks_df
    )


def replay_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each request against the player's point-in-time history.

    Only matches that started before the request are included. The current meta is used for all requests.
    """
    data = Datasets(spark, data_dir)

    def materialize_timeline() -> DataFrame:
        requests_df = materialize(data.requests(), "requests")
        matches_df = data.history_matches()
        return point_in_time.build_timeline(
            requests_df, data.read("match_index"), matches_df
        )

    timeline_df, offers_df = run_concurrently(spark, materialize_timeline, data.offers)
    return point_in_time.replay_requests(timeline_df, data.read("champions"), offers_df)
