"""Queries on the champion catalog and its images."""

from pyspark.sql import DataFrame, SparkSession

from pickwise.jobs import builds
from pickwise.operators import catalog, spelling
from pickwise.plans.datasets import Datasets


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest catalog document as the attribute table, with a lane for each champion.

    The latest version is the first entry in the published version list. If its document is missing or
    malformed, the result is empty.
    """
    datasets = Datasets(spark, data_dir)
    inputs = map(datasets.read, ("catalog_versions", "catalog_docs", "lane_rules"))
    return builds.publish_catalog(*inputs, datasets.output("catalog"))


def build_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the asset file for the pinned catalog version: name, splash and icon per champion id.

    For duplicate ids, the name comes from the last entry.
    """
    datasets = Datasets(spark, data_dir)
    return builds.publish_assets(
        datasets.read("catalog_docs"), datasets.output("assets")
    ).drop("position")


def asset_alias_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the published assets by both id and display name, so either can be used as a lookup key.

    Returns one row per alias. If two assets share an alias, the later one in the asset file is kept.
    """
    datasets = Datasets(spark, data_dir)
    return catalog.build_alias_index(
        builds.publish_assets(datasets.read("catalog_docs"), datasets.output("assets"))
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the champions that the lane rules do not cover, per catalog version.

    A rising count indicates that the manually maintained rules are out of date.
    """
    datasets = Datasets(spark, data_dir)
    return catalog.coverage_by_version(
        *map(datasets.read, ("catalog_versions", "catalog_docs", "lane_rules"))
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the champions added, removed, renamed or rebalanced between consecutive catalog versions.

    Versions without a valid document are skipped. For a changed entry, `fields` lists the fields that differ.
    """
    datasets = Datasets(spark, data_dir)
    return catalog.catalog_changes(
        datasets.read("catalog_versions"), datasets.read("catalog_docs")
    )


def name_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List champion spellings in matches, their pick counts, and whether a normalized key would match them.

    A spelling that is not in the catalog is excluded from profiles and recommendations. `status` is 'exact',
    'by_key', 'ambiguous' or 'missing'.
    """
    datasets = Datasets(spark, data_dir)
    return spelling.audit_names(datasets.picks("champion"), datasets.read("champions"))
