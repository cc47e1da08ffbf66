"""Player histories: one validated row for each of a player's most recent matches.

A *slot* is a player's entry in the match index, joined to their pick in that match if there is one. The most
recent slots are selected before validation, so an invalid match leaves a gap instead of being replaced by an
older one.

The narrow match index is limited to each player's most recent matches before any document is read, and Spark
also applies that limit before the shuffle. The remaining entries are joined to the documents, which are shuffled
as one row per match and never exploded: each slot looks up its pick by array position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, rank, row_number

from pickwise.functions.numbers import kda, round_exact
from pickwise.operators import picks
from pickwise.operators.accounts import count_requests_by_player
from pickwise.operators.joins import HotKeys, prefilter
from pickwise.rules import COUNTERS, HISTORY_LENGTH
from pickwise.sources.schemas import PARTICIPANT_FIELDS
from pickwise.sources.scratch import materialize

# A pick is included in a history only if the source fields of all of these columns are non-null.
REQUIRED_COLUMNS = ("player_name", "champion", "role", "win", *COUNTERS)
# The pick columns to read from match documents.
SOURCE_COLUMNS = ("player_id", *REQUIRED_COLUMNS)
# SQL predicate that selects the slots that become history rows.
IS_USABLE = "skip_reason IS NULL"

_SKIP_REASON = """
    CASE
        WHEN seats IS NULL THEN 'no_document'
        WHEN seats = 0 THEN 'no_participants'
        WHEN seat IS NULL THEN 'player_absent'
        WHEN null_field IS NOT NULL THEN 'null_field'
    END
"""


def deduplicate_match_index(match_index: DataFrame) -> DataFrame:
    """Deduplicate the match index by player and match. Partial aggregation merges duplicates before the shuffle."""
    return match_index.groupBy("player_id", "match_id").agg(
        F.max("match_ts").alias("match_ts")
    )


def recency_order() -> list[Column]:
    """Return the sort keys that order a player's matches newest first. Null timestamps sort last."""
    return [desc("match_ts"), desc("match_id")]


def select_recent_matches(df: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Return one row for each of a player's `length` most recent matches, with a 1-based `recency` rank.

    Duplicates are dropped only after the shuffle, so deduplicate the input first if it may have very many.
    """
    recency_window = Window.partitionBy("player_id").orderBy(*recency_order())
    is_first_occurrence = rank().over(recency_window) == row_number().over(
        recency_window
    )
    return (
        df.withColumns(
            {
                "recency": dense_rank().over(recency_window),
                "is_first_copy": is_first_occurrence,
            }
        )
        .filter(f"recency <= {length} AND is_first_copy")
        .drop("is_first_copy")
    )


def build_slots_from_matches(matches: DataFrame) -> DataFrame:
    """Build a slot for each player and match in the documents, using the documents' own timestamps."""
    participants = picks.select_first_participants(matches).selectExpr(
        "*", f"{_first_null_field_sql('participant')} AS null_field"
    )
    skip_reason_sql = "if(null_field IS NULL, NULL, 'null_field') AS skip_reason"
    return picks.unpack_participants(participants).selectExpr("*", skip_reason_sql)


def build_all_slots(
    match_index: DataFrame, matches: DataFrame, players: DataFrame
) -> DataFrame:
    """Build a slot for every indexed match of `players`, however old. The prefilter may include a few other players."""
    entries = deduplicate_match_index(prefilter(match_index, players, "player_id"))
    return _join_first_picks(
        entries, matches, HotKeys(match_index, ["match_id"], count_copies=False)
    )


def build_recent_slots(
    match_index: DataFrame, matches: DataFrame, length: int = HISTORY_LENGTH
) -> DataFrame:
    """Build the `length` most recent slots of every player."""
    entries = match_index
    hot_matches = HotKeys(match_index, ["match_id"])
    # Duplicates share a match ID, so only a hot match can have enough of them to justify an extra shuffle.
    if hot_matches.found:
        entries = deduplicate_match_index(entries)
        hot_matches = HotKeys(match_index, ["match_id"], count_copies=False)
    return _join_first_picks(
        select_recent_matches(entries, length), matches, hot_matches
    )


def build_requested_slots(
    match_index: DataFrame,
    matches: DataFrame,
    requests: DataFrame,
    length: int = HISTORY_LENGTH,
) -> DataFrame:
    """Build the `length` most recent slots of each player in `requests`, with their request count.

    `requests` should be materialized. The match index is scanned once, and other players' entries are filtered
    out during the scan. The most recent remaining entries are materialized, and only the documents that they
    reference are shuffled.
    """
    entries = deduplicate_match_index(prefilter(match_index, requests, "player_id"))
    request_counts = count_requests_by_player(requests)
    recent = materialize(
        select_recent_matches(entries, length).join(request_counts, "player_id"),
        "recent-listings",
    )
    return _join_first_picks(
        recent, prefilter(matches, recent, "match_id"), HotKeys(recent, ["match_id"])
    )


def to_history(slots: DataFrame, *extra_columns: str) -> DataFrame:
    """Project the valid slots to the history schema, followed by any `extra_columns`."""
    kda_ratio = kda(col("kills"), col("deaths"), col("assists"))
    return (
        slots.filter(IS_USABLE)
        .withColumn("kda", kda_ratio)
        .withColumn("kda", round_exact(col("kda"), 2))
        .selectExpr(
            "player_id",
            "match_id",
            "match_ts",
            "player_name",
            "champion",
            "role",
            "int(win) AS win",
            "kills",
            "deaths",
            "assists",
            "kda",
            "damage_dealt",
            "damage_taken",
            "gold",
            "vision",
            *extra_columns,
        )
    )


def repartition_by_player(history: DataFrame) -> DataFrame:
    """Repartition by `player_id`, so that downstream per-player operations need no further shuffle."""
    return history.repartition("player_id")


def build_history(
    match_index: DataFrame,
    matches: DataFrame,
    length: int = HISTORY_LENGTH,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the history of every player in the match index, partitioned by player."""
    return repartition_by_player(
        to_history(build_recent_slots(match_index, matches, length), *extra_columns)
    )


def history_from_matches(matches: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Build the history of every player in the documents, using the documents' own timestamps."""
    return to_history(select_recent_matches(build_slots_from_matches(matches), length))


def find_skipped_matches(slots: DataFrame) -> DataFrame:
    """Return the slots that failed validation, each with the first applicable `reason` and any null `field`."""
    return slots.filter(f"NOT ({IS_USABLE})").selectExpr(
        "player_id",
        "match_id",
        "recency",
        "skip_reason AS reason",
        "null_field AS field",
    )


def _join_first_picks(
    entries: DataFrame, matches: DataFrame, hot_matches: HotKeys
) -> DataFrame:
    """Join each distinct index entry to its player's first pick, adding `seat`, the pick columns and `skip_reason`.

    Documents are shuffled as one array per column, so column pruning drops the arrays that the caller does not use.
    """
    fields = picks.get_participant_fields(matches)
    array_exprs = {name: f"info.participants.{field}" for name, field in fields.items()}
    array_exprs["null_field"] = (
        f"transform(info.participants, seated -> {_first_null_field_sql('seated')})"
    )
    documents = picks.with_game_columns(matches).selectExpr(
        "* EXCEPT (match_ts, info)",
        "coalesce(array_size(info.participants), 0) AS seats",
        *[f"{array_sql} AS {name}_by_seat" for name, array_sql in array_exprs.items()],
    )
    element_exprs = {
        name: f"{name}_by_seat[seat]" for name in array_exprs if name != "player_id"
    }
    # The generator blocks predicate pushdown, so downstream filters cannot cause the array search to be repeated.
    position_sql = "explode_outer(array(nullif(int(array_position(player_id_by_seat, player_id)) - 1, -1))) AS seat"
    # Force a sort-merge join: size estimates treat an array as a single value, so Spark could choose a broadcast.
    return (
        hot_matches.join(
            entries, picks.distinct_matches(documents).hint("merge"), "left"
        )
        .selectExpr("*", position_sql)
        .selectExpr("*", *picks.pick_column_exprs(element_exprs))
        .selectExpr("*", f"{_SKIP_REASON} AS skip_reason")
        .drop("seats", *[f"{name}_by_seat" for name in array_exprs])
    )


def _first_null_field_sql(participant_sql: str) -> str:
    """Build SQL that returns the name of a participant's first null required field, or null if there is none."""
    fields = [PARTICIPANT_FIELDS[column].name for column in REQUIRED_COLUMNS]
    when_clauses = " ".join(
        f"WHEN {participant_sql}.{field} IS NULL THEN '{field}'" for field in fields
    )
    return f"CASE {when_clauses} END"
