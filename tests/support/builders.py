"""Builders for input rows. All names and documents are synthetic test data."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pickwise.sources.schemas import INPUT_TABLES

START = datetime(2025, 5, 5)


def at_minute(minutes: float) -> datetime:
    """Return the timestamp `minutes` after `START` (a Monday at 00:00)."""
    return START + timedelta(minutes=minutes)


def make_pick(player="ana", champion="Archer", role="TOP", win=True, **fields) -> dict:
    """Build a complete participant record; `fields` overrides defaults by document field name."""
    return {
        "puuid": player,
        "gameName": player,
        "championName": champion,
        "individualPosition": role,
        "teamPosition": role,
        "teamId": 100 if win else 200,
        "win": win,
        "kills": 1,
        "deaths": 1,
        "assists": 1,
        "totalDamageDealtToChampions": 10,
        "totalDamageTaken": 10,
        "goldEarned": 10,
        "visionScore": 1,
    } | fields


def match(
    match_id: str, started_at: datetime | None, participants: list | None, **fields
) -> tuple:
    """Build a `matches` row."""
    info = {"gameMode": "RANKED", "gameVersion": "15.10.1.1", "gameDuration": 1800}
    return match_id, started_at, info | {"participants": participants} | fields


def make_document(
    match_id: str | None, started_at: datetime | None, info: dict | None
) -> dict:
    """Convert a `matches` row to the JSON document structure used in the raw dump."""
    created_ms = started_at and (started_at - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )
    return {
        "metadata": {"matchId": match_id},
        "info": info and info | {"gameCreation": created_ms},
    }


def make_line(
    line_id: int,
    content: tuple | str | None,
    landed_at: datetime = START,
    collector="c0",
) -> tuple:
    """Build a `match_lines` row from a `matches` row or raw text."""
    text = (
        json.dumps(make_document(*content)) if isinstance(content, tuple) else content
    )
    return line_id, collector, landed_at, text


def champion(
    name: str, attack=5, defense=5, magic=5, difficulty=5, tags="Scout", lane="TOP"
) -> tuple:
    """Build a `champions` row."""
    return name, lane, tags, difficulty, attack, defense, magic


def make_match_index(matches: list[tuple]) -> list[tuple]:
    """Build the per-player match index that the upstream service would store for these matches."""
    return [
        (participant["puuid"], match_id, started_at or START)
        for match_id, started_at, info in matches
        for participant in (info or {}).get("participants") or []
        if participant and participant["puuid"] is not None
    ]


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows; `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        _to_arrow(schema, rows), INPUT_TABLES.get(schema, schema)
    )


def append_rows(folder: Path, table: str, rows: list[tuple]) -> None:
    """Append rows to a table in `folder` as a new Parquet part file."""
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow(table, rows), path / f"part-{len(list(path.iterdir()))}.parquet"
    )


def _to_arrow(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
