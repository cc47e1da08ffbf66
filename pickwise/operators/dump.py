"""Parsing, validation and deduplication of the JSON lines in the raw match dump."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    row_number,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from pickwise.functions.numbers import hash_to_unit_interval
from pickwise.functions.times import epoch_micros, from_epoch_millis
from pickwise.operators.documents import with_parsed_document
from pickwise.operators.joins import prefilter
from pickwise.operators.picks import explode_picks
from pickwise.operators.relational import exprs, first_per_group
from pickwise.sources.schemas import (
    DUMP_FIELDS,
    DUMP_PICKS,
    PICK_COLUMNS,
    DocumentFields,
    dump_line_schema,
    info_schema,
)
from pickwise.sources.scratch import materialize

LATE_AFTER_SECONDS = 86_400

_REJECT_REASON_SQL = r"""
    CASE
        WHEN document IS NULL THEN if(line RLIKE '[^ \t\r\n]', 'malformed', 'blank')
        WHEN exists(document.info.participants, p -> p IS NOT NULL) IS NOT TRUE THEN 'no_picks'
        WHEN document.{0.match_id} IS NULL THEN 'no_match_id'
        WHEN document.{0.started} IS NULL THEN 'no_time'
    END
"""


def parse_lines(
    lines: DataFrame,
    columns: Collection[str] = PICK_COLUMNS,
    fields: DocumentFields = DUMP_FIELDS,
) -> DataFrame:
    """Parse each line into the match store's columns (`match_id`, `match_ts`, `info`) and add a `reason`.

    `reason` is the rejection reason, or null for an accepted line. Only the fields needed for the given pick
    columns are parsed.
    """
    created_millis = col(f"document.{fields.started}")
    target_schema = info_schema(columns)
    info = struct(*[f"document.info.{name}" for name in target_schema.names]).cast(
        target_schema
    )
    return (
        with_parsed_document(lines, "line", dump_line_schema(columns, fields))
        .withColumns(
            {
                "match_id": col(f"document.{fields.match_id}"),
                "created_millis": created_millis,
                "match_ts": from_epoch_millis(created_millis),
                "info": when(col("document.info").isNotNull(), info),
                "reason": expr(_REJECT_REASON_SQL.format(fields)),
            }
        )
        .drop("document")
    )


def dump_picks(parsed: DataFrame) -> DataFrame:
    """Explode all parsed lines, accepted or not, into picks. In the dump, `role` is the individual position."""
    return (
        explode_picks(parsed).drop("role").withColumnRenamed("individual_role", "role")
    )


def build_pick_table(parsed: DataFrame) -> DataFrame:
    """Project `dump_picks` to the columns that are persisted for downstream jobs."""
    return dump_picks(parsed).select(*StructType.fromDDL(DUMP_PICKS).names)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their rejection reason and raw text."""
    return parsed.filter("reason IS NOT NULL").select(
        "line_id", "collector", "landed_at", "reason", "line"
    )


def filter_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that have a match ID, a timestamp and at least one pick."""
    return parsed.filter("reason IS NULL").drop("reason")


def drop_accepted_text(parsed: DataFrame) -> DataFrame:
    """Null out the raw text of accepted lines to save storage. Rejected lines keep it for quarantine."""
    return parsed.withColumn("line", expr("if(reason IS NULL, NULL, line)"))


def materialize_parsed_lines(
    lines: DataFrame,
    columns: Collection[str] = PICK_COLUMNS,
    fields: DocumentFields = DUMP_FIELDS,
) -> DataFrame:
    """Parse the lines once into a scratch table, for jobs that read them several times."""
    return materialize(
        drop_accepted_text(parse_lines(lines, columns, fields)), "parsed-lines"
    )


def latest_copies(parsed: DataFrame) -> DataFrame:
    """Deduplicate accepted lines by match, keeping the one with the latest `landed_at`."""
    return first_per_group(
        filter_accepted_lines(parsed),
        ["match_id"],
        [desc("landed_at"), desc("line_id")],
    )


def materialize_lines_with_length(
    lines: DataFrame,
    columns: Collection[str] = PICK_COLUMNS,
    fields: DocumentFields = DUMP_FIELDS,
) -> tuple[DataFrame, DataFrame]:
    """Return the `materialize_parsed_lines` output with `line_length`, and the tied lines with their raw text.

    Raw text is needed only to break ties between distinct lines with the same match and length. Those lines are
    looked up by digest and reparsed, so the text of other accepted lines is neither stored nor shuffled.
    Pass the union of both DataFrames to `longest_copies`.
    """
    hashed_lines = lines.withColumns(
        {"line_length": F.length("line"), "digest": unhex(sha2("line", 256))}
    )
    parsed = materialize_parsed_lines(hashed_lines, columns, fields)
    accepted = filter_accepted_lines(parsed)
    tied_keys = (
        accepted.select("match_id", "line_length", "digest")
        .distinct()
        .groupBy("match_id", "line_length")
        .count()
        .filter("count > 1")
    )
    tied_lines = prefilter(
        hashed_lines, prefilter(accepted, tied_keys, "match_id, line_length"), "digest"
    )
    return parsed, parse_lines(tied_lines, columns, fields)


def longest_copies(parsed: DataFrame) -> DataFrame:
    """Deduplicate accepted lines by match, keeping the longest and breaking ties lexicographically.

    The result is independent of row order and file layout. A row may have `line_length` instead of its raw
    text, as produced by `materialize_lines_with_length`.
    """
    length = col("line_length") if "line_length" in parsed.columns else F.length("line")
    return first_per_group(
        filter_accepted_lines(parsed),
        ["match_id"],
        [length.desc(), asc_nulls_last("line")],
    )


def sample_lines(lines: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample lines by hashing `line_id`, so the result is independent of row order and file layout."""
    return lines.filter(hash_to_unit_interval("line_id", seed=seed) < fraction)


def collector_health(
    parsed: DataFrame, late_after_seconds: float = LATE_AFTER_SECONDS
) -> DataFrame:
    """Count total, rejected, duplicate and late lines per collector, and compute the mean delay.

    A line is a duplicate (`repeated`) if any collector had already delivered its match.
    """
    delay_seconds = (epoch_micros(col("landed_at")) - col("created_millis") * 1e3) / 1e6
    is_accepted = col("reason").isNull()
    # Pre-aggregate duplicates to one row per match and collector before ranking collectors by arrival.
    deliveries = (
        parsed.withColumn("delay", when(is_accepted, delay_seconds))
        .groupBy(when(is_accepted, col("match_id")).alias("match_id"), "collector")
        .agg(
            *exprs(
                "count(*) AS lines",
                "count(delay) AS accepted",
                f"count_if(delay > {late_after_seconds}) AS late",
                "sum(delay) AS delay",
                "min(struct(landed_at, line_id)) AS arrival",
            )
        )
    )
    arrival_rank = row_number().over(Window.partitionBy("match_id").orderBy("arrival"))
    return (
        deliveries.withColumn("place", arrival_rank)
        .groupBy("collector")
        .agg(
            *exprs(
                "sum(lines) AS lines",
                "sum(lines - accepted) AS rejected",
                "sum(accepted) - count_if(accepted > 0 AND place = 1) AS repeated",
                "sum(late) AS late",
                "try_divide(sum(delay), sum(accepted)) AS mean_delay",
            )
        )
    )
