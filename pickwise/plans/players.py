"""Queries on player profiles, similar players and teammate networks."""

from pyspark.sql import DataFrame, SparkSession

from pickwise.operators import (
    accounts,
    catalog,
    graphs,
    neighbors,
    players,
    profiles,
    sketches,
)
from pickwise.plans.datasets import Datasets
from pickwise.rules import FEATURES, PERFORMANCE_COUNTERS, STYLES
from pickwise.sources.scratch import materialize


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's mean champion features and mean performance over their recent matches.

    Matches are weighted equally. `matched_games` counts the matches with features available in the catalog.
    """
    profiles_df = Datasets(spark, data_dir).profiles()
    return profiles_df.select(
        "player_id", "games", "matched_games", *FEATURES, *PERFORMANCE_COUNTERS
    )


def profiles_by_patch_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles using the champion features from each match's patch instead of the curated catalog.

    Matches on a patch with no usable catalog remain unmatched, because balance values from other patches do
    not apply.
    """
    data = Datasets(spark, data_dir)
    features_df = catalog.build_patch_catalogs(
        data.read("catalog_versions"), data.read("catalog_docs")
    )
    features_df = materialize(features_df, "features")
    enriched_df = profiles.with_features(
        data.history("patch"), features_df, on=["patch", "champion"]
    )
    return profiles.summarize_history(enriched_df).select(
        "player_id", "games", "matched_games", *FEATURES
    )


def favorite_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's two most played roles in their recent matches.

    Matches with no role form a separate group, which can rank in the top two. Ties are broken by role name.
    """
    return profiles.favorite_roles(Datasets(spark, data_dir).history())


def champion_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's results on recently played champions, which the recommender excludes.

    Returns one row per player and champion, aggregated across roles.
    """
    data = Datasets(spark, data_dir)
    return profiles.champion_pools(data.history(), data.read("champions"))


def profile_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive display fields for each profile: role badge, levels, bar lengths and dominant stat.

    Labels are derived from the rounded means, so they are consistent with the displayed values.
    """
    bar_cols = [f"{style}_{suffix}" for suffix in ("level", "pct") for style in STYLES]
    labeled_df = profiles.with_labels(Datasets(spark, data_dir).profiles())
    return labeled_df.select("player_id", "role_badge", *bar_cols, "dominant_stat")


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players per segment, grouped by main role, dominant stat and levels.

    Every player with a history belongs to exactly one segment.
    """
    return players.player_segments(Datasets(spark, data_dir).profiles())


def player_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's percentile ranks for kills, assists and vision within their main role.

    Values range from 0 to 1, and players with equal means get the same rank.
    """
    return players.player_percentiles(Datasets(spark, data_dir).history())


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in each player's style and main role between their previous and latest history.

    `drift` is the distance between the two profiles. Players without enough matches for both are excluded.
    """
    data = Datasets(spark, data_dir)
    matches_df = data.history_matches()
    return players.profile_drift(
        data.read("match_index"), matches_df, data.read("champions")
    )


def rolling_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rolling form and profile as of the start of each match.

    The window covers only the 50 preceding matches, so a row can be used to predict its match without leakage.
    """
    data = Datasets(spark, data_dir)
    return players.compute_rolling_form(
        data.careers("champion", "win", "kills"), data.read("champions")
    )


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rate by catalog difficulty and champion experience, to validate the difficulty ratings.

    Experience is a human player's game number on the champion, bucketed as '1', '2-5', '6-20' or '21+'.
    """
    data = Datasets(spark, data_dir)
    return players.learning_curves(
        data.careers("win", known=["champion"]), data.read("champions")
    )


def premade_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of players who regularly team up, and whose results are therefore not independent.

    Two human players share an edge if they teamed up in at least five matches, making up at least 20% of each
    player's matches. Groups are the connected components, and players with no edges are excluded.
    """
    matches_df = Datasets(spark, data_dir).matches("player_id", "team")
    return graphs.premade_groups(graphs.build_teammate_edges(matches_df))


def crawl_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of hops from the most requested player to every other player via shared matches.

    Paths do not pass through bots. Unreachable players have null `hops`.
    """
    data = Datasets(spark, data_dir)
    return graphs.crawl_distance(
        data.read("match_index"), accounts.count_requests_by_player(data.requests())
    )


def approx_similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five approximate nearest neighbors by profile.

    Reported distances are exact, but the search may occasionally miss a closer player.
    """
    return neighbors.find_similar_players(Datasets(spark, data_dir).profiles())


def approx_pool_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's approximate nearest neighbor by champion pool overlap.

    Only pools with at least five champions are considered. The reported overlap is exact.
    """
    return neighbors.find_similar_pools(Datasets(spark, data_dir).pools())


def approx_hot_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most requested handles, whose reports are worth caching.

    Every handle with at least 0.5% of requests is included, whether valid or not. Counts are approximate.
    """
    return sketches.find_hot_handles(Datasets(spark, data_dir).read("lookups"))
