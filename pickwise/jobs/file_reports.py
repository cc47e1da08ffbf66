"""Build a report for every player from raw match JSON and two catalog files, without any prebuilt tables."""

from pyspark.sql import DataFrame, SparkSession

from pickwise.concurrency import run_concurrently
from pickwise.jobs import builds
from pickwise.jobs.ranking import RankingPipeline
from pickwise.operators import catalog, dump, history, meta, reports
from pickwise.settings import DEFAULTS, Settings
from pickwise.sources import files
from pickwise.sources.scratch import materialize

_LATEST_NAME_SQL = "max_by(player_name, struct(match_ts, match_id)) AS name"


def publish_reports_from_files(
    spark: SparkSession,
    documents: str,
    catalog_csv: str,
    catalog_file: str,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish `history`, `meta`, `assets` and `reports` under `output`, and return the reports.

    `documents` are JSON Lines files, plain or compressed, and `catalog_file` is the downloaded catalog for the
    configured asset version. Invalid records go to `rejected_lines` and `skipped_matches`, and never fail the run.
    """
    history_csv, meta_path, assets_path = (
        f"{output}/{name}" for name in ("history", "meta", "assets")
    )
    catalog_docs = files.read_catalog_documents(
        spark, catalog_file, settings.asset_version
    )
    lines = files.read_json_lines(spark, documents)
    columns = {*history.SOURCE_COLUMNS, *meta.META_COLUMNS}
    parsed, tied_lines = dump.materialize_lines_with_length(
        lines, columns, settings.document_fields
    )
    matches = dump.longest_copies(parsed.unionByName(tied_lines)).select(
        "match_id", "match_ts", "info"
    )
    slots = history.select_recent_matches(
        history.build_slots_from_matches(matches).drop("seat", "individual_role"),
        settings.history_length,
    )
    run_concurrently(
        spark,
        lambda: builds.write_history(slots, history_csv, f"{output}/skipped_matches"),
        lambda: files.write_parquet(
            meta.build_meta_from_picks(dump.dump_picks(parsed), settings.min_games),
            meta_path,
        ),
        lambda: files.write_parquet(
            dump.rejected_lines(parsed), f"{output}/rejected_lines"
        ),
        lambda: builds.publish_assets(
            catalog_docs, assets_path, settings.asset_version, settings.asset_base_url
        ),
    )
    return publish_player_reports(
        spark,
        history_csv,
        catalog_csv,
        meta_path,
        assets_path,
        f"{output}/reports",
        settings,
    )


def publish_player_reports(
    spark: SparkSession,
    history_csv: str,
    catalog_csv: str,
    meta_path: str,
    assets_path: str,
    reports_path: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return one nested JSON report per player in a published history, using their latest `name`."""
    ranking = RankingPipeline(files.read_catalog_csv(spark, catalog_csv), settings)
    history_df = files.read_history_csv(spark, history_csv)
    profiles = materialize(
        ranking.profiles(history_df, reports.HISTORY_GAMES, _LATEST_NAME_SQL),
        "profiles",
    )
    recommendations = ranking.recommend(
        profiles, ranking.offers(files.read_meta(spark, meta_path))
    )
    aliases = catalog.build_alias_index(files.read_assets(spark, assets_path))
    formatted = reports.format_recommendations(
        recommendations, ranking.champions, aliases
    )
    return files.write_reports(
        reports.build_player_reports(profiles, formatted, ["history_games", "name"]),
        reports_path,
    )
