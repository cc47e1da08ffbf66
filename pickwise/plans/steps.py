"""Intermediate steps of the main jobs, exposed as full-table queries for tracing how a result is derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, posexplode

from pickwise.functions import numbers, text
from pickwise.operators import (
    accounts,
    catalog,
    dump,
    history,
    meta,
    picks,
    profiles,
    recommender,
    reports,
)
from pickwise.operators.joins import join_lookup
from pickwise.plans.datasets import Datasets
from pickwise.rules import ASSET_VERSION, FEATURES, PERFORMANCE_COUNTERS, STYLES

_PICK_KEYS = ("match_id", "seat")
_CANDIDATE_KEYS = ("player_id", "champion", "role")


def explode_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each dump line into one row per participant, with seat and player id."""
    parsed_df = dump.parse_lines(
        Datasets(spark, data_dir).read("match_lines"), ["player_id"]
    )
    return picks.explode_participants(parsed_df).selectExpr(
        "line_id", "seat", "participant.puuid AS player_id"
    )


def project_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the champion, role, result, kills, deaths and assists of every pick in the dump."""
    pick_columns = ["champion", "win", "kills", "deaths", "assists"]
    parsed_df = dump.parse_lines(
        Datasets(spark, data_dir).read("match_lines"),
        ["individual_role", *pick_columns],
    )
    return dump.dump_picks(parsed_df).select("line_id", "seat", "role", *pick_columns)


def item_role_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate win rate and game count per champion and role in the dump, without the minimum-games filter."""
    return meta.build_meta(Datasets(spark, data_dir).read("match_lines"), min_games=0)


def filter_min_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion-role pairs that exceed the meta's minimum-games threshold."""
    return meta.build_meta(Datasets(spark, data_dir).read("match_lines")).drop(
        "win_rate"
    )


def parse_handle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's handle into name and tag, and flag whether it is valid."""
    requests_df = accounts.deduplicate_requests(
        Datasets(spark, data_dir).read("lookups")
    )
    parsed_df = requests_df.withColumn("halves", text.parse_handle(col("handle")))
    return parsed_df.selectExpr(
        "request_id", "halves.*", "halves IS NOT NULL AS is_valid"
    )


def resolve_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each known handle to a player."""
    return accounts.get_handle_owners(Datasets(spark, data_dir).read("accounts"))


def recent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's most recent matches from the match index, without reading match documents."""
    return history.select_recent_matches(
        history.deduplicate_match_index(Datasets(spark, data_dir).read("match_index"))
    )


def first_participant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seat and champion of each player's first participant record in each match."""
    first_picks_df = picks.select_first_picks(
        Datasets(spark, data_dir).matches("player_id", "champion")
    )
    return first_picks_df.select("player_id", *_PICK_KEYS, "champion")


def join_match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each recent match to the player's seat and champion, which are null if missing from the match store."""
    return (
        Datasets(spark, data_dir)
        .slots()
        .select("player_id", "match_id", "recency", "seat", "champion")
    )


def quarantine_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored picks that fail history validation, regardless of recency, with the name of the null field."""
    validated_df = history.build_slots_from_matches(
        Datasets(spark, data_dir).history_matches()
    )
    return validated_df.filter("null_field IS NOT NULL").select(
        "player_id", *_PICK_KEYS, "null_field"
    )


def project_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history row for every valid pick in the match store, regardless of recency."""
    return history.to_history(
        history.build_slots_from_matches(Datasets(spark, data_dir).history_matches())
    )


def kda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KDA of every pick, rounded to two decimal places."""
    kda_ratio = numbers.kda(col("kills"), col("deaths"), col("assists"))
    picks_df = Datasets(spark, data_dir).picks("kills", "deaths", "assists")
    return picks_df.select(*_PICK_KEYS, numbers.round_exact(kda_ratio, 2).alias("kda"))


def round_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the win rate of every champion and role to each precision used in reports."""
    rounded_cols = {
        f"win_rate_{digits}": numbers.round_exact(col("win_rate"), digits)
        for digits in range(1, 5)
    }
    return (
        item_role_stats(spark, data_dir)
        .withColumns(rounded_cols)
        .select("champion", "role", *rounded_cols)
    )


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every pick's champion name into a join key that ignores spelling variants."""
    picks_df = Datasets(spark, data_dir).picks("champion")
    return picks_df.select(
        *_PICK_KEYS, "champion", text.name_key(col("champion")).alias("name_key")
    )


def select_catalog_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of the latest catalog document, which is the first in the version list."""
    datasets = Datasets(spark, data_dir)
    latest_doc_df = catalog.get_latest_document(
        datasets.read("catalog_docs"), datasets.read("catalog_versions")
    )
    return catalog.extract_catalog_entries(latest_doc_df).select(
        "version", "position", "entry_key", "id", "name"
    )


def project_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the attribute table from all catalog documents, including those not in the version list."""
    datasets = Datasets(spark, data_dir)
    return catalog.build_catalog(
        datasets.read("catalog_docs"), datasets.read("lane_rules")
    )


def assign_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a lane to every pick's champion using the manually maintained lane rules.

    Picks use catalog ids while the rules use display names, so ids are mapped through the latest catalog.
    An id missing from the catalog is looked up unchanged.
    """
    datasets = Datasets(spark, data_dir)
    df = catalog.with_display_names(
        datasets.picks("champion"), select_catalog_version(spark, data_dir)
    )
    return catalog.assign_lanes(df, datasets.read("lane_rules"), "display_name").select(
        *_PICK_KEYS, "champion", "lane"
    )


def asset_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the splash and icon URLs from every pick's champion id."""
    champion = col("champion")
    url_cols = {
        "splash": text.splash_url(champion),
        "icon": text.icon_url(champion, ASSET_VERSION),
    }
    return (
        Datasets(spark, data_dir)
        .picks("champion")
        .withColumns(url_cols)
        .select(*_PICK_KEYS, *url_cols)
    )


def join_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every pick to its champion's images in the asset index, where available."""
    datasets = Datasets(spark, data_dir)
    enriched_df = reports.with_images(datasets.picks("champion"), datasets.aliases())
    return enriched_df.select(*_PICK_KEYS, "champion", "icon", "splash")


def split_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pick and cleaned champion tag, with the tag's position in the catalog's tag list."""
    datasets = Datasets(spark, data_dir)
    exploded_tags = posexplode(text.split_tags(col("tags"))).alias("position", "tag")
    tags_df = datasets.read("champions").select("champion", exploded_tags)
    return join_lookup(datasets.picks("champion"), tags_df, ["champion"]).select(
        *_PICK_KEYS, "position", "tag"
    )


def join_history_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every history row to its champion's features, which are null if the name has no catalog match."""
    datasets = Datasets(spark, data_dir)
    enriched_df = profiles.with_features(datasets.history(), datasets.read("champions"))
    return enriched_df.select("player_id", "match_id", "champion", *FEATURES)


def played_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's played champions, which are excluded from their recommendations."""
    return (
        Datasets(spark, data_dir)
        .pools()
        .select("player_id", explode("pool").alias("champion"))
    )


def role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's recent games per role."""
    return profiles.role_counts(Datasets(spark, data_dir).history())


def player_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's profile: the unrounded means of four features and three performance counters."""
    return (
        Datasets(spark, data_dir)
        .profiles()
        .select("player_id", *FEATURES, *PERFORMANCE_COUNTERS)
    )


def format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each player's profile means for display in reports."""
    return profiles.round_profiles(player_profile(spark, data_dir))


def join_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each player's favorite roles and champion pool as delimited strings."""
    roles = text.join_labels(col("roles"), ", ")
    pool = text.join_labels(col("pool"))
    summaries_df = profiles.summarize_history(Datasets(spark, data_dir).history())
    return summaries_df.select("player_id", roles.alias("roles"), pool.alias("pool"))


def profile_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each player's attack, defense and magic as low, medium or high."""
    return _select_labeled_profiles(
        spark, data_dir, *[f"{style}_level" for style in STYLES]
    )


def profile_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's attack, defense and magic as percentages for the profile bars."""
    return _select_labeled_profiles(
        spark, data_dir, *[f"{style}_pct" for style in STYLES]
    )


def dominant_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which of attack, defense and magic is highest in each player's profile."""
    return _select_labeled_profiles(spark, data_dir, "dominant_stat")


def join_candidates_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the meta to champion features to produce the full candidate set."""
    return Datasets(spark, data_dir).offers().drop("popularity")


def popularity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the popularity term for every champion and role in the candidate set."""
    return (
        Datasets(spark, data_dir)
        .offers()
        .select("champion", "role", "games", "popularity")
    )


def candidates_in_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates in each player's favorite roles, including champions already played."""
    datasets = Datasets(spark, data_dir)
    return recommender.join_offers_by_role(*datasets.recommender_inputs()).select(
        *_CANDIDATE_KEYS, "role_rank"
    )


def exclude_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's candidates, excluding champions already in their pool."""
    return _select_scored_candidates(spark, data_dir)


def feature_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each candidate's features and the player's profile."""
    return _select_scored_candidates(spark, data_dir, "distance")


def similarity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity term for each candidate."""
    return _select_scored_candidates(spark, data_dir, "similarity")


def difficulty_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difficulty fit term for each candidate."""
    return _select_scored_candidates(spark, data_dir, "difficulty_fit")


def hybrid_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted score for each candidate."""
    return _select_scored_candidates(spark, data_dir, "score")


def top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's top candidates directly from the match store, without publishing a history table."""
    return Datasets(spark, data_dir).recommendations()


def format_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each recommendation for display in reports."""
    datasets = Datasets(spark, data_dir)
    return reports.format_recommendations(
        datasets.recommendations(), datasets.read("champions"), datasets.aliases()
    )


def _select_labeled_profiles(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return profiles.with_labels(Datasets(spark, data_dir).profiles()).select(
        "player_id", *columns
    )


def _select_scored_candidates(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    datasets = Datasets(spark, data_dir)
    return recommender.score_candidates(*datasets.recommender_inputs()).select(
        *_CANDIDATE_KEYS, *columns
    )
