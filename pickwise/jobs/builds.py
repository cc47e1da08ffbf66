"""Batch builds for the product's datasets. Builds are safe to rerun, and those that publish return what they wrote."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pickwise.concurrency import run_concurrently
from pickwise.jobs.ranking import RankingPipeline
from pickwise.jobs.stores import MatchStore
from pickwise.operators import catalog, dump, history, meta, quality, reports
from pickwise.operators.joins import HotKeys
from pickwise.operators.picks import distinct_matches
from pickwise.operators.recommender import PROFILE_COLUMNS
from pickwise.rules import ASSET_BASE_URL, ASSET_VERSION, MIN_GAMES
from pickwise.settings import DEFAULTS, Settings
from pickwise.sources import files, schemas
from pickwise.sources.buckets import BucketedMatches
from pickwise.sources.scratch import materialize
from pickwise.sources.tables import Tables

logger = logging.getLogger(__name__)

_INGESTED_COLUMNS = (
    "player_id",
    "champion",
    "individual_role",
    "win",
    "kills",
    "deaths",
    "assists",
)


def is_landing_table(path: str) -> bool:
    """Return whether a dump is a `.parquet` landing table rather than raw JSON Lines files."""
    return path.rstrip("/").endswith(".parquet")


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read dump lines from a `.parquet` landing table or from raw JSON Lines files."""
    if is_landing_table(path):
        return spark.read.schema(schemas.INPUT_TABLES["match_lines"]).parquet(path)
    return files.read_json_lines(spark, path)


def publish_meta(
    spark: SparkSession, dump_path: str, meta_path: str, min_games: int = MIN_GAMES
) -> DataFrame:
    """Build the meta table from the match dump and write it as Parquet."""
    return files.write_parquet(
        meta.build_meta(read_dump(spark, dump_path), min_games), meta_path
    )


def publish_patch_meta(
    lines: DataFrame, path: str, patch: str | None = None
) -> DataFrame:
    """Write the meta table partitioned by patch. If `patch` is given, rebuild and overwrite only that partition."""
    meta_df = meta.build_meta_by_patch(lines)
    if patch is not None:
        meta_df = meta_df.filter(meta_df["patch"] == patch)
    overwrite_mode = "static" if patch is None else "dynamic"
    files.create_overwrite_writer(meta_df, path).option(
        "partitionOverwriteMode", overwrite_mode
    ).parquet(path, partitionBy="patch")
    # Without an explicit schema, the partition value '15.10' would be inferred as the number 15.1.
    return (
        lines.sparkSession.read.schema(meta_df.schema)
        .parquet(path)
        .select(*meta_df.columns)
    )


def publish_dump_picks(
    spark: SparkSession, dump_path: str, picks_path: str
) -> DataFrame:
    """Parse the dump once into a typed table of picks, so that downstream jobs need not read JSON."""
    parsed = dump.parse_lines(read_dump(spark, dump_path), _INGESTED_COLUMNS)
    return files.write_parquet(dump.build_pick_table(parsed), picks_path)


def publish_meta_of_picks(
    spark: SparkSession, picks_path: str, meta_path: str, min_games: int = MIN_GAMES
) -> DataFrame:
    """Build and write the meta table from the output of `publish_dump_picks`, without reading any JSON."""
    picks = spark.read.schema(schemas.DUMP_PICKS).parquet(
        files.require_complete_output(spark, picks_path)
    )
    return files.write_parquet(meta.build_meta_from_picks(picks, min_games), meta_path)


def triage_dump(lines: DataFrame, folder: str) -> DataFrame:
    """Write the lines, unchanged, to the `verdict=accepted` and `verdict=quarantined` partitions in one pass.

    Returns the quarantined lines with their `reason`.
    """
    verdict_sql = "if(reason IS NULL, 'accepted', 'quarantined') AS verdict"
    classified = dump.parse_lines(lines, ["win"]).selectExpr(
        *lines.columns, "reason", verdict_sql
    )
    return (
        files.write_parquet(classified, folder, "verdict")
        .filter("verdict = 'quarantined'")
        .drop("verdict")
    )


def write_bucketed_matches(matches: DataFrame, path: str, num_buckets: int) -> None:
    """Bucket a batch of documents on write, so that later history builds avoid shuffling their largest input."""
    BucketedMatches(matches.sparkSession, path).append(
        distinct_matches(matches), num_buckets
    )


def import_matches(lines: DataFrame, tables: Tables, settings: Settings) -> DataFrame:
    """Overwrite `matches` and `match_index` from raw JSON documents; write and return the rejected documents."""
    parsed = dump.materialize_parsed_lines(lines, fields=settings.document_fields)
    matches = dump.latest_copies(parsed).select("match_id", "match_ts", "info")
    player_id_sql = (
        "explode(array_distinct(array_compact(info.participants.puuid))) AS player_id"
    )
    match_index = files.write_parquet(matches, tables.path("matches")).selectExpr(
        player_id_sql, "match_id", "match_ts"
    )
    files.write_parquet(match_index, tables.path("match_index"))
    return files.write_parquet(
        dump.rejected_lines(parsed), tables.path("rejected_documents")
    )


def load_match_documents(
    tables: Tables, settings: Settings, *columns: str
) -> DataFrame:
    """Read match documents from the configured source, with at least the fields the given pick columns need."""
    if settings.bucketed_matches:
        return BucketedMatches(tables.spark, settings.bucketed_matches).read()
    if settings.match_store:
        return (
            MatchStore(tables.spark, settings.match_store)
            .read()
            .select("match_id", "match_ts", "info")
        )
    return tables.matches(*columns)


def collect_recent_slots(
    tables: Tables, settings: Settings, requests: DataFrame | None = None
) -> DataFrame:
    """Return the latest matches, valid or not, of all indexed players or those in materialized, resolved `requests`."""
    index = tables.read("match_index")
    matches = load_match_documents(tables, settings, *history.SOURCE_COLUMNS)
    if requests is None:
        return history.build_recent_slots(index, matches, settings.history_length)
    return history.build_requested_slots(
        index, matches, requests, settings.history_length
    )


def write_history(slots: DataFrame, history_path: str, skipped_path: str) -> DataFrame:
    """Write players' valid recent slots as history CSV, and the skipped ones as Parquet.

    Returns the slots as a materialized scratch table, which is much cheaper to reread than the CSV.
    """
    slots = materialize(slots, "slots")
    run_concurrently(
        slots.sparkSession,
        lambda: files.write_csv(history.to_history(slots), history_path),
        lambda: files.write_parquet(history.find_skipped_matches(slots), skipped_path),
    )
    return slots


def publish_history(
    slots: DataFrame, history_path: str, skipped_path: str
) -> DataFrame:
    """Run `write_history` and return the history read back from the CSV."""
    write_history(slots, history_path, skipped_path)
    return files.read_history_csv(slots.sparkSession, history_path)


def publish_catalog(
    versions: DataFrame, docs: DataFrame, lane_rules: DataFrame, path: str
) -> DataFrame:
    """Write the latest catalog as CSV and log how many of its champions have no lane."""
    catalog_df = catalog.build_catalog(
        catalog.get_latest_document(docs, versions), lane_rules
    )
    files.write_csv(catalog_df.drop("version"), path)
    published_df = files.read_catalog_csv(docs.sparkSession, path)
    logger.info(
        "The catalog holds %d champions; %d have no lane",
        *catalog.lane_coverage(published_df).first()
    )
    return published_df


def publish_assets(
    docs: DataFrame,
    path: str,
    version: str = ASSET_VERSION,
    base_url: str = ASSET_BASE_URL,
) -> DataFrame:
    """Write the asset file for one catalog version."""
    files.write_assets(catalog.build_assets(docs, version, base_url), path)
    return files.read_assets(docs.sparkSession, path)


def recommend_from_files(
    history_df: DataFrame,
    catalog_path: str,
    meta_path: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute recommendations for all players in a published history, using a catalog CSV and the meta table."""
    spark = history_df.sparkSession
    ranking = RankingPipeline(files.read_catalog_csv(spark, catalog_path), settings)
    profiles = materialize(
        ranking.profiles(history_df).select("player_id", *PROFILE_COLUMNS), "profiles"
    )
    return ranking.recommend(
        profiles, ranking.offers(files.read_meta(spark, meta_path))
    )


def publish_reports(
    resolved_requests: DataFrame,
    profiles: DataFrame,
    recommendations: DataFrame,
    champions: DataFrame,
    assets_path: str,
    reports_path: str,
    hot_players: HotKeys,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Write one nested JSON report, including `extra_columns`, per resolved request whose player has a profile."""
    spark = resolved_requests.sparkSession
    aliases = catalog.build_alias_index(files.read_assets(spark, assets_path))
    formatted = reports.format_recommendations(recommendations, champions, aliases)
    player_reports = reports.build_player_reports(profiles, formatted, extra_columns)
    return files.write_reports(
        reports.join_requests_to_reports(
            resolved_requests, player_reports, hot_players, extra_columns
        ),
        reports_path,
    )


def publish_violations(
    matches: DataFrame, champions: DataFrame, path: str
) -> DataFrame:
    """Write all data quality violations in the match store and return a summary per rule."""
    violations = files.write_parquet(quality.find_violations(matches, champions), path)
    return quality.summarize_violations(violations, matches)
