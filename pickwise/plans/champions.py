"""Queries for champion, role and lineup statistics over the match store."""

from pyspark.sql import DataFrame, SparkSession

from pickwise.operators import champions, coplay, sketches, teams
from pickwise.plans.datasets import Datasets
from pickwise.rules import COUNTERS
from pickwise.sources import files


def meta_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate picks, players and win rate by game mode, role and champion, with all subtotals.

    `rolled` distinguishes subtotal nulls from nulls in the data. Distinct player counts are exact.
    """
    datasets = Datasets.sized_for(spark, data_dir, "matches")
    return champions.meta_rollup(
        datasets.picks("game_mode", "role", "champion", "player_id", "win")
    )


def champion_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KDA, kill participation, and damage, gold and vision per minute for each champion and role.

    Each metric is a ratio of sums. Picks with a missing or negative counter, or without a duration, are
    excluded.
    """
    datasets = Datasets(spark, data_dir)
    return champions.champion_performance(
        datasets.picks("champion", "role", "team", "duration", *COUNTERS)
    )


def role_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the role used for histories differs from the role used for the meta.

    The recommender joins one to the other, so a mismatch gives players recommendations for the wrong
    role.
    """
    return champions.role_agreement(
        Datasets(spark, data_dir).picks("game_mode", "role", "individual_role")
    )


def observed_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each champion's observed lane in ranked play with its manually assigned lane.

    Every catalog champion has a row. `agrees` is null if either lane is unknown.
    """
    datasets = Datasets(spark, data_dir)
    return champions.observed_lanes(
        datasets.picks("game_mode", "champion", "role"), datasets.read("champions")
    )


def tag_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate picks and win rate per champion class and role.

    A pick counts once for each distinct tag of its champion.
    """
    datasets = Datasets(spark, data_dir)
    return champions.tag_meta(
        datasets.picks("champion", "role", "win"), datasets.read("champions")
    )


def lane_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute head-to-head win rates between champions in the same role, for counter picks.

    Only unambiguous matchups count: exactly two picks in a role, on different champions, with one winner. Each
    appears from both perspectives.
    """
    return teams.lane_matchups(
        Datasets(spark, data_dir).matches("champion", "role", "win")
    )


def duo_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each champion pair's win rate as teammates with the mean of their individual win rates.

    A `win_rate` well above `expected_rate` over many games indicates synergy.
    """
    return teams.duo_synergy(
        Datasets(spark, data_dir).matches("champion", "team", "win")
    )


def team_style_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate of each team composition of attack, defense and magic champions.

    A champion's style is its highest feature. Only sides with five picks of known style are included.
    """
    datasets = Datasets(spark, data_dir)
    return teams.team_style_win_rates(
        datasets.picks("champion", "team", "win"), datasets.read("champions")
    )


def champion_coplay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each champion's ten nearest neighbors by player overlap.

    Uses the cosine similarity of the two player sets, so popularity alone does not make a champion a neighbor.
    """
    return coplay.find_champion_neighbors(Datasets(spark, data_dir).pools())


def pool_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from champion pools, with one or two antecedents and a single consequent.

    Minimum support is five players and 1% of all players. A `lift` above 1 indicates a positive association.
    """
    return coplay.pool_rules(Datasets(spark, data_dir).pools())


def approx_champion_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each champion's distinct players, per patch and overall, from persisted sketches.

    Rows for the patch 'all' merge the sketches, so a player active in several patches counts once.
    """
    datasets = Datasets(spark, data_dir)
    reach_sketches = sketches.build_reach_sketches(
        datasets.picks("patch", "champion", "player_id")
    )
    return sketches.estimate_champion_reach(
        files.write_parquet(reach_sketches, datasets.output("reach-sketches"))
    )


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of each match counter per role, as a baseline for player performance.

    Returns one row per role and counter, with its 10th, 50th, 90th and 99th percentiles.
    """
    return sketches.estimate_stat_quantiles(
        Datasets(spark, data_dir).picks("role", *COUNTERS)
    )
