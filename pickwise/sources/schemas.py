"""Explicit schemas for all input tables and published files. Readers never infer a schema."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from pickwise.rules import FEATURES

# Maps each column of the flattened pick table to its source field in the match document, in document order.
GAME_FIELDS = {
    "game_mode": StructField("gameMode", StringType()),
    "patch": StructField("gameVersion", StringType()),
    "duration": StructField("gameDuration", IntegerType()),
}
PARTICIPANT_FIELDS = {
    "player_id": StructField("puuid", StringType()),
    "player_name": StructField("gameName", StringType()),
    "champion": StructField("championName", StringType()),
    "individual_role": StructField("individualPosition", StringType()),
    "role": StructField("teamPosition", StringType()),
    "team": StructField("teamId", IntegerType()),
    "win": StructField("win", BooleanType()),
    "kills": StructField("kills", IntegerType()),
    "deaths": StructField("deaths", IntegerType()),
    "assists": StructField("assists", IntegerType()),
    "damage_dealt": StructField("totalDamageDealtToChampions", IntegerType()),
    "damage_taken": StructField("totalDamageTaken", IntegerType()),
    "gold": StructField("goldEarned", IntegerType()),
    "vision": StructField("visionScore", IntegerType()),
}
PICK_COLUMNS = (*GAME_FIELDS, *PARTICIPANT_FIELDS)


class DocumentFields(NamedTuple):
    """JSON field paths for the participant name, match ID and match start time (epoch milliseconds)."""

    name: str = PARTICIPANT_FIELDS["player_name"].name
    match_id: str = "metadata.matchId"
    started: str = "info.gameCreation"


DUMP_FIELDS = DocumentFields()


def info_schema(
    columns: Collection[str] = PICK_COLUMNS, fields: DocumentFields = DUMP_FIELDS
) -> StructType:
    """Return the schema of a match document's `info` struct, pruned to the given pick columns.

    Spark does not prune the fields of an exploded array of structs, so readers request a narrow schema.
    """
    unknown_columns = set(columns) - set(PICK_COLUMNS)
    if unknown_columns:
        raise ValueError(f"Not pick columns: {sorted(unknown_columns)}")
    game_fields = [field for name, field in GAME_FIELDS.items() if name in columns]
    fields_by_column = PARTICIPANT_FIELDS | {
        "player_name": StructField(fields.name, StringType())
    }
    participant_fields = [
        field for name, field in fields_by_column.items() if name in columns
    ]
    if not participant_fields:
        raise ValueError(
            "At least one participant column is needed to tell which seats are taken"
        )
    return StructType(
        [
            *game_fields,
            StructField("participants", ArrayType(StructType(participant_fields))),
        ]
    )


def match_schema(columns: Collection[str] = PICK_COLUMNS) -> str:
    """Return the DDL schema of the matches table."""
    return f"match_id string, match_ts timestamp_ntz, info {info_schema(columns).simpleString()}"


def dump_line_schema(
    columns: Collection[str] = PICK_COLUMNS, fields: DocumentFields = DUMP_FIELDS
) -> StructType:
    """Return the schema of the JSON document on each line of the match dump."""
    schema = StructType().add("info", info_schema(columns, fields))
    for path, data_type in (
        (fields.match_id, StringType()),
        (fields.started, LongType()),
    ):
        *parents, leaf = path.split(".")
        struct = schema
        for parent in parents:
            struct = (
                struct if parent in struct.names else struct.add(parent, StructType())
            )[parent].dataType
        struct.add(leaf, data_type)
    return schema


# Parse entries as variants first, so that a malformed entry cannot corrupt its document or the entry order.
CATALOG_DOCUMENT = StructType().add("data", MapType(StringType(), VariantType()))
CATALOG_ENTRY = (
    StructType()
    .add("id", StringType())
    .add("name", StringType())
    .add("tags", ArrayType(StringType()))
    .add(
        "info",
        StructType([StructField(feature, IntegerType()) for feature in FEATURES]),
    )
)

CATALOG = "champion string, lane string, tags string, difficulty int, attack int, defense int, magic int"
META = "champion string, role string, win_rate double, games bigint"
PICK_COUNTS = "champion string, role string, games bigint, wins bigint"
DUMP_PICKS = (
    "line_id bigint, seat int, match_id string, match_ts timestamp_ntz, player_id string, champion string, "
    "role string, win boolean, kills int, deaths int, assists int"
)
PLAYER_FILE = (
    "player_name string, champion string, role string, win int, kills int, deaths int, assists int, "
    "kda double, damage_dealt int, damage_taken int, gold int, vision int"
)
HISTORY = f"player_id string, match_id string, match_ts timestamp_ntz, {PLAYER_FILE}"
RECOMMENDATIONS = "player_id string, rank int, champion string, role string, win_rate double, games bigint, score double"
REJECTED_LINES = "line_id bigint, collector string, landed_at timestamp_ntz, reason string, line string"
REJECTED_REQUESTS = "request_id bigint, name string, tag string, reason string"
ASSET_FILE = (
    "map<string, struct<id: string, name: string, splash: string, icon: string>>"
)
REPORT = (
    "request_id bigint, name string, tag string, roles array<string>, "
    "profile struct<attack: double, defense: double, magic: double, difficulty: double, "
    "kills: double, assists: double, vision: double>, "
    "recommendations array<struct<champion: string, win_rate: double, games: bigint, score: double, "
    "tags: string, difficulty: int, icon: string, splash: string>>"
)

INPUT_TABLES = {
    "match_lines": "line_id bigint, collector string, landed_at timestamp_ntz, line string",
    "matches": match_schema(),
    "match_index": "player_id string, match_id string, match_ts timestamp_ntz",
    "accounts": "player_id string, name string, tag string, seen_at timestamp_ntz",
    "lookups": "request_id bigint, requested_at timestamp_ntz, handle string",
    "champions": CATALOG,
    "catalog_docs": "version string, doc string",
    "catalog_versions": "list_pos bigint, version string",
    "lane_rules": "priority int, lane string, champion string",
}


def input_schema(table_name: str, pick_columns: Collection[str] = PICK_COLUMNS) -> str:
    """Return the schema of an input table, with match documents pruned to `pick_columns`."""
    return (
        match_schema(pick_columns)
        if table_name == "matches"
        else INPUT_TABLES[table_name]
    )
