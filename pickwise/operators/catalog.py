"""Champion catalog parsing, version comparison, lane assignment and image assets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    desc,
    max_by,
    min_by,
    struct,
)

from pickwise.functions.text import icon_url, join_labels, patch_of, splash_url
from pickwise.operators.documents import cast_variant_sql, with_parsed_document
from pickwise.operators.joins import join_lookup
from pickwise.operators.relational import exprs, first_per_group, with_previous_value
from pickwise.rules import ASSET_BASE_URL, ASSET_VERSION, DEFAULT_LANE, FEATURES
from pickwise.sources.schemas import CATALOG_DOCUMENT, CATALOG_ENTRY

_TRACKED_FIELDS = ("name", "tags", *FEATURES)


def parse_documents(docs: DataFrame) -> DataFrame:
    """Parse `doc` into the map column `data`, dropping documents with invalid JSON or no data object."""
    return (
        with_parsed_document(docs, "doc", CATALOG_DOCUMENT)
        .selectExpr("*", "document.data")
        .filter("data IS NOT NULL")
        .drop("doc", "document")
    )


def extract_catalog_entries(docs: DataFrame) -> DataFrame:
    """Explode valid documents into one row per entry, with `position`, `entry_key`, id, name, tags and features."""
    return (
        parse_documents(docs)
        .selectExpr("*", "posexplode(data) AS (position, entry_key, untyped)")
        .selectExpr("*", f"{cast_variant_sql('untyped', CATALOG_ENTRY)} AS entry")
        .selectExpr("*", "entry.id", "entry.name", "entry.tags", "entry.info.*")
        .drop("data", "untyped", "entry")
    )


def get_latest_document(docs: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the document for the first version in the published list, as version strings do not sort reliably."""
    return docs.filter(
        col("version") == versions.selectExpr("min_by(version, list_pos)").scalar()
    )


def with_display_names(picks: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `display_name` from one document's `entries`, using the last entry per id and falling back to the id."""
    names = entries.groupBy(col("id").alias("champion")).agg(
        max_by("name", "position").alias("display_name")
    )
    joined = join_lookup(picks, names, ["champion"], "left")
    return joined.withColumn("display_name", coalesce("display_name", "champion"))


def assign_lanes(
    df: DataFrame, lane_rules: DataFrame, name_col: str = "champion"
) -> DataFrame:
    """Add the `lane` of the first rule by priority that matches the display name in `name_col`, or the default."""
    lanes = lane_rules.groupBy(col("champion").alias(name_col)).agg(
        min_by("lane", "priority").alias("lane")
    )
    return join_lookup(df, lanes, [name_col], "left").fillna({"lane": DEFAULT_LANE})


def build_catalog(docs: DataFrame, lane_rules: DataFrame) -> DataFrame:
    """Build the champion attribute table, with one row per document `version` and entry."""
    entries = extract_catalog_entries(docs).withColumnRenamed("name", "champion")
    return (
        assign_lanes(entries, lane_rules)
        .withColumn("tags", join_labels(col("tags")))
        .select(
            "version",
            "champion",
            "lane",
            "tags",
            "difficulty",
            "attack",
            "defense",
            "magic",
        )
    )


def lane_coverage(catalog: DataFrame, *keys: str) -> DataFrame:
    """Count all catalog rows (`total`) and those with the default lane (`unassigned`), grouped by `keys`."""
    return catalog.groupBy(*keys).agg(
        *exprs("count(*) AS total", f"count_if(lane = '{DEFAULT_LANE}') AS unassigned")
    )


def coverage_by_version(
    versions: DataFrame, docs: DataFrame, lane_rules: DataFrame
) -> DataFrame:
    """Return the lane coverage of every listed version, with zeros where the document is missing or invalid."""
    is_latest = col("list_pos") == versions.selectExpr("min(list_pos)").scalar()
    return (
        versions.select("version", is_latest.alias("is_latest"))
        .join(
            lane_coverage(build_catalog(docs, lane_rules), "version"), "version", "left"
        )
        .fillna(0)
    )


def catalog_changes(versions: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the entries added, removed or changed between consecutive listed versions with valid documents."""
    valid_versions = versions.join(parse_documents(docs), "version", "left_semi")
    version_pairs = with_previous_value(
        valid_versions, "version", [bitwise_not("list_pos")]
    )
    entries = _deduplicate_entry_keys(extract_catalog_entries(docs)).select(
        "version", "entry_key", struct(*_TRACKED_FIELDS).alias("entry")
    )
    after = entries.toDF("version", "entry_key", "after").join(version_pairs, "version")
    before = entries.toDF("previous_version", "entry_key", "before").join(
        version_pairs, "previous_version"
    )
    change_type = "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END"
    changed_fields = ", ".join(
        f"if(before.{name} <=> after.{name}, NULL, '{name}')"
        for name in _TRACKED_FIELDS
    )
    return (
        after.join(before, ["version", "entry_key", "previous_version"], "full")
        .filter("NOT before <=> after")
        .selectExpr("*", f"{change_type} AS change")
        .selectExpr(
            "*",
            f"if(change = 'changed', concat_ws(',', {changed_fields}), NULL) AS fields",
        )
        .drop("before", "after")
    )


def build_patch_catalogs(versions: DataFrame, docs: DataFrame) -> DataFrame:
    """Return champion features from the latest listed version of each `patch`, keyed as in the match data."""
    patch_versions = versions.withColumn("patch", patch_of(col("version"))).filter(
        "patch IS NOT NULL"
    )
    entries = extract_catalog_entries(
        docs.join(first_per_group(patch_versions, ["patch"], ["list_pos"]), "version")
    )
    return _deduplicate_entry_keys(entries).selectExpr(
        "patch", "entry_key AS champion", *FEATURES
    )


def build_assets(
    docs: DataFrame, version: str = ASSET_VERSION, base_url: str = ASSET_BASE_URL
) -> DataFrame:
    """Return the name and image URLs per champion id. A duplicate id keeps its first `position` and last name."""
    return (
        extract_catalog_entries(docs.filter(col("version") == version))
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(*exprs("min(position) AS position", "max_by(name, position) AS name"))
        .withColumns(
            {
                "splash": splash_url(col("id"), base_url),
                "icon": icon_url(col("id"), version, base_url),
            }
        )
    )


def build_alias_index(assets: DataFrame) -> DataFrame:
    """Index assets by both id and display name. On an alias collision, keep the asset with the later position."""
    aliases = assets.selectExpr(
        "*", "explode(array_compact(array(id, nullif(name, '')))) AS alias"
    )
    return first_per_group(aliases, ["alias"], [desc("position")]).select(
        "alias", "id", "name", "splash", "icon"
    )


def _deduplicate_entry_keys(entries: DataFrame) -> DataFrame:
    """Keep the last entry per version and key, matching how JSON parsers handle duplicate object keys."""
    return first_per_group(entries, ["version", "entry_key"], [desc("position")])
