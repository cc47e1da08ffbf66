"""Helpers for the document schema that operators expect: an integer `doc_id`, a `text`, and any extra columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, struct

# Composite key that identifies a document even when ids are null or duplicated. Null ids sort last.
DOC_KEY = ["doc", "variant"]


def sanitize_text(column: str | Column = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the sanitized, non-null `text`."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def is_holdout() -> Column:
    """Return whether `doc_id` is in the 20% holdout set used for model evaluation, or null for a null id."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Add `DOC_KEY` and rename passthrough columns to avoid name collisions. `original_columns` reverts both."""
    return docs.toDF(*_internal_column_names(docs)).selectExpr(
        "*",
        f"coalesce(bigint(doc_id), {2**63 - 1}L) AS doc",
        "xxhash64(text) AS variant",
    )


def original_columns(docs: DataFrame, without: tuple[str, ...] = ()) -> list[Column]:
    """Return expressions that restore the columns of `docs` from a DataFrame derived from `with_doc_key(docs)`."""
    name_pairs = zip(_internal_column_names(docs), docs.columns)
    return [
        col(internal_name).alias(name)
        for internal_name, name in name_pairs
        if name.lower() not in without
    ]


def deduplicate_by_key(keyed_df: DataFrame) -> DataFrame:
    """Keep one row per `DOC_KEY` (id and text), breaking ties by the other columns cast to a string."""
    tiebreaker = struct(
        *(name for name in keyed_df.columns if name not in ("text", *DOC_KEY))
    ).cast("string")
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(tiebreaker))
    return keyed_df.withColumn("place", row_number).filter("place = 1").drop("place")


def _internal_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"carried_{i}"
        for i, name in enumerate(docs.columns)
    ]
