"""Redact players in the raw text of a JSON match document.

Parsing and re-serializing a document would reformat its numbers and collapse duplicate keys, so only the redacted
values are replaced and every other character is preserved.
"""

import json
import re
from collections.abc import Collection, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, when

_SEPARATORS = re.compile(r"[ \t\r\n,:]*")


class _JsonValue(NamedTuple):
    """A JSON value and its offsets in the source text. `key` is set only for object members."""

    key: str | None
    content: Any
    start: int
    stop: int


def redact_players(line: Column, player_ids: Column, name_field: str) -> Column:
    """Null out the given players' ids and names in `line`. If `player_ids` is null, the text is not sent to Python."""

    def redact_batch(lines: pa.Array, id_lists: pa.Array) -> pa.Array:
        pairs = zip(lines.to_pylist(), id_lists.to_pylist())
        return pa.array(
            [
                text and redact_players_in_json(text, ids, name_field)
                for text, ids in pairs
            ],
            pa.string(),
        )

    return coalesce(
        arrow_udf(redact_batch, "string")(
            when(player_ids.isNotNull(), line), player_ids
        ),
        line,
    )


def redact_players_in_json(
    text: str, player_ids: Collection[str], name_field: str
) -> str:
    """Null out the id and name of each participant in `player_ids`. `text` must be a single valid JSON object."""
    decode = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode

    def iter_children(start: int) -> Iterator[_JsonValue]:
        pos, key = _skip_separators(text, start + 1), None
        while text[pos] not in "]}":
            if text[start] == "{":
                key, pos = decode(text, pos)
                pos = _skip_separators(text, pos)
            content, stop = decode(text, pos)
            yield _JsonValue(key, content, pos, stop)
            pos = _skip_separators(text, stop)

    nodes = [_JsonValue(None, None, _skip_separators(text, 0), len(text))]
    for key, expected_type in (("info", dict), ("participants", list), (None, dict)):
        children = (child for parent in nodes for child in iter_children(parent.start))
        nodes = [
            child
            for child in children
            if child.key == key and isinstance(child.content, expected_type)
        ]
    fields = (
        field
        for node in nodes
        if node.content.get("puuid") in player_ids
        for field in iter_children(node.start)
    )
    offsets = [
        offset
        for field in fields
        if field.key in ("puuid", name_field)
        for offset in (field.start, field.stop)
    ]
    return "null".join(
        text[start:stop]
        for start, stop in zip([0, *offsets[1::2]], [*offsets[::2], len(text)])
    )


def _skip_separators(text: str, pos: int) -> int:
    return _SEPARATORS.match(text, pos).end()
