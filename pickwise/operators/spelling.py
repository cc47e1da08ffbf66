"""Champion name matching: matches use catalog ids, while the curated catalog mostly uses display names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, expr

from pickwise.functions.text import name_key
from pickwise.operators.joins import join_lookup
from pickwise.operators.relational import exprs


def with_catalog_flag(df: DataFrame, champions: DataFrame) -> DataFrame:
    """Add `in_catalog`: whether the row's champion name has an exact match in the catalog."""
    flagged = join_lookup(
        df, champions.selectExpr("champion", "true AS in_catalog"), ["champion"], "left"
    )
    return flagged.selectExpr(*df.columns, "in_catalog IS TRUE AS in_catalog")


def normalize_champion_names(df: DataFrame, champions: DataFrame) -> DataFrame:
    """Replace each name not in the catalog with the first catalog name that has the same normalized key, if any."""
    join_key = name_key(col("champion"), keep_digits=True).alias("name_key")
    names_by_key = (
        champions.groupBy(join_key)
        .agg(collect_list("champion").alias("names"))
        .filter("name_key <> ''")
    )
    canonical_name_sql = (
        "if(NOT array_contains(names, champion), array_min(names), champion)"
    )
    joined = join_lookup(df.select("*", join_key), names_by_key, ["name_key"], "left")
    return joined.withColumn("champion", expr(canonical_name_sql)).select(*df.columns)


def count_spellings(picks: DataFrame) -> DataFrame:
    """Count the `picks` for each spelling of a champion name."""
    return (
        picks.filter("champion IS NOT NULL")
        .groupBy("champion")
        .agg(count("*").alias("picks"))
    )


def audit_names(picks: DataFrame, champions: DataFrame) -> DataFrame:
    """Report each spelling's pick count and whether it matches the catalog exactly or by normalized key."""
    join_key = name_key(col("champion"))
    catalog_by_key = champions.groupBy(join_key.alias("name_key")).agg(
        *exprs("count(*) AS key_matches", "min(champion) AS keyed_name")
    )
    status_sql = """
        CASE
            WHEN in_catalog THEN 'exact'
            WHEN key_matches = 1 THEN 'by_key'
            WHEN key_matches > 1 THEN 'ambiguous'
            ELSE 'missing'
        END
    """
    return (
        with_catalog_flag(count_spellings(picks), champions)
        .withColumn("name_key", join_key)
        .join(catalog_by_key, "name_key", "left")
        .selectExpr(
            "champion",
            "name_key",
            "picks",
            "coalesce(key_matches, 0) AS key_matches",
            f"{status_sql} AS status",
            "CASE WHEN in_catalog THEN champion WHEN key_matches = 1 THEN keyed_name END AS catalog_name",
        )
    )
