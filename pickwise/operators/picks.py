"""Flatten nested match documents into picks, with one row per match participant.

Per-match values, such as a player's first seat or a team's line-up, are computed on the nested arrays.
Exploding the document and regrouping the picks would require sorting ten times as many rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pickwise.functions.text import patch_of
from pickwise.operators.relational import first_per_group
from pickwise.sources.schemas import GAME_FIELDS, PARTICIPANT_FIELDS

# Sort columns that put each player's picks in chronological order.
PLAY_ORDER = ("player_id", "match_ts", "match_id")
# SQL expressions for a match document's pick count, winner count and distinct non-null team IDs.
PICK_COUNT = "coalesce(array_size(array_compact(info.participants)), 0)"
WINNER_COUNT = "coalesce(array_size(filter(info.participants.win, win -> win)), 0)"
KNOWN_TEAMS = "array_compact(array_distinct(info.participants.teamId))"


def distinct_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate documents or derived rows by `match_id`. Later grouping by match reuses this shuffle."""
    return first_per_group(matches, ["match_id"])


def with_game_columns(matches: DataFrame) -> DataFrame:
    """Add `game_mode`, `patch` and `duration`, skipping any whose source field is not in the schema."""
    info_fields = matches.schema["info"].dataType.names
    columns = {
        name: col(f"info.{field.name}")
        for name, field in GAME_FIELDS.items()
        if field.name in info_fields
    }
    if "patch" in columns:
        columns["patch"] = patch_of(columns["patch"])
    return matches.withColumns(columns) if columns else matches


def get_participant_fields(matches: DataFrame) -> dict[str, str]:
    """Map pick column names to the participant fields present in the schema."""
    return _get_struct_fields(
        matches.schema["info"].dataType["participants"].dataType.elementType
    )


def pick_column_exprs(source_exprs: Mapping[str, str]) -> list[str]:
    """Build aliased SQL expressions for pick columns from their raw values. An empty role becomes null."""
    cleaned = {
        name: f"nullif({sql}, '')" if name == "role" else sql
        for name, sql in source_exprs.items()
    }
    return [f"{sql} AS {name}" for name, sql in cleaned.items()]


def explode_participants(matches: DataFrame) -> DataFrame:
    """Explode `info` into one row per non-null `participant`, with game columns and a zero-based `seat`."""
    return (
        with_game_columns(matches)
        .selectExpr("*", "posexplode_outer(info.participants) AS (seat, participant)")
        .filter("participant IS NOT NULL")
        .drop("info")
    )


def select_first_participants(
    matches: DataFrame, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one `participant` per match and non-null player ID.

    Bots and duplicated participant lists put the same player in several seats. This keeps the lowest seat
    in which all pick columns in `required_cols` are non-null.
    """
    player_ids = "info.participants.puuid"
    if required_cols:
        has_required = " AND ".join(
            f"seated.{PARTICIPANT_FIELDS[name].name} IS NOT NULL"
            for name in required_cols
        )
        player_ids = f"transform(info.participants, seated -> if({has_required}, seated.puuid, NULL))"
    return (
        explode_participants(
            distinct_matches(matches).selectExpr("*", f"{player_ids} AS players")
        )
        .filter("seat = array_position(players, participant.puuid) - 1")
        .drop("players")
    )


def unpack_participants(participants: DataFrame) -> DataFrame:
    """Flatten the `participant` struct into one pick column per field present in the schema."""
    fields = _get_struct_fields(participants.schema["participant"].dataType)
    columns = pick_column_exprs(
        {name: f"participant.{field}" for name, field in fields.items()}
    )
    return participants.selectExpr("* EXCEPT (participant)", *columns)


def explode_picks(matches: DataFrame) -> DataFrame:
    """Explode match documents into picks without deduplicating them."""
    return unpack_participants(explode_participants(matches))


def flatten_picks(matches: DataFrame) -> DataFrame:
    """Deduplicate match documents and explode them into picks."""
    return explode_picks(distinct_matches(matches))


def select_first_picks(
    matches: DataFrame, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one pick per match and player, as chosen by `select_first_participants`."""
    return unpack_participants(select_first_participants(matches, required_cols))


def _get_struct_fields(schema: StructType) -> dict[str, str]:
    return {
        name: field.name
        for name, field in PARTICIPANT_FIELDS.items()
        if field.name in schema.names
    }
