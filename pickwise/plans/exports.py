"""Round-trip queries that each write one export format and read it back."""

from pyspark.sql import DataFrame, SparkSession

from pickwise.operators import catalog, meta, recommender, reports
from pickwise.plans.datasets import Datasets
from pickwise.rules import PERFORMANCE_COUNTERS
from pickwise.sources import files
from pickwise.sources.scratch import materialize


def sink_meta_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the meta as a Parquet table."""
    data = Datasets(spark, data_dir)
    return files.write_parquet(
        meta.build_meta(data.read("match_lines")), data.output("meta")
    )


def sink_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all player histories as semicolon-delimited CSV."""
    data = Datasets(spark, data_dir)
    path = data.output("history")
    files.write_csv(data.history(), path)
    return files.read_history_csv(spark, path)


def sink_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated catalog as semicolon-delimited CSV for manual editing."""
    data = Datasets(spark, data_dir)
    path = data.output("catalog")
    files.write_csv(data.read("champions"), path)
    return files.read_catalog_csv(spark, path)


def sink_assets_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the assets as a single JSON object and read them back with the `position` of each key."""
    data = Datasets(spark, data_dir)
    path = data.output("assets")
    files.write_assets(catalog.build_assets(data.read("catalog_docs")), path)
    return files.read_assets(spark, path)


def sink_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports as nested JSON Lines and return one row per request with its array sizes."""
    data = Datasets(spark, data_dir)
    path = data.output("reports")
    profiles_df, offers_df = data.recommender_inputs(*PERFORMANCE_COUNTERS)
    recommendations_df = recommender.recommend(profiles_df, offers_df)
    formatted_df = reports.format_recommendations(
        recommendations_df, data.read("champions"), data.aliases()
    )
    requests_df = materialize(data.requests(), "requests")
    files.write_reports(
        reports.join_requests_to_reports(
            requests_df, reports.build_player_reports(profiles_df, formatted_df)
        ),
        path,
    )
    return files.read_reports(spark, path).selectExpr(
        "request_id",
        "name",
        "tag",
        "size(roles) AS roles",
        "size(recommendations) AS recommendations",
    )
