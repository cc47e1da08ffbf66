"""Tests that erasure removes only the IDs and names of closed accounts. All players and lines are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pickwise.cli import main
from pickwise.functions.redaction import redact_players_in_json
from pickwise.jobs.erasure import (
    RECEIPT_COLUMNS,
    IncompleteErasureError,
    erase_closed_accounts,
    verify_erasure,
)
from pickwise.operators import history, joins, meta
from pickwise.operators.erasure import PlayerEraser
from pickwise.sources.tables import Tables
from tests.support.builders import (
    at_minute,
    append_rows,
    make_df,
    make_match_index,
    make_line,
    match,
    make_pick,
)
from tests.support.compare import collect_as_dict, rows

ANONYMIZED_FIELDS = {"puuid": None, "gameName": None}
PARTICIPANTS = [
    make_pick("gone"),
    None,
    make_pick("ana"),
    make_pick("gone", "Witch"),
    make_pick("Gone"),
]
ANONYMIZED_PARTICIPANTS = [
    pick and (pick | ANONYMIZED_FIELDS if pick["puuid"] == "gone" else pick)
    for pick in PARTICIPANTS
]
UNDATED_MATCH_TEMPLATE = '{"x":1.50,"info":{"participants":[7,{"puuid" : %s,"kills":"n/a","gameName":%s,"y":[1e400]}]}}'
JSON_VALUES = st.recursive(
    st.none() | st.integers() | st.text() | st.just("gone"),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["puuid", "info", "]}"]), children),
    max_leaves=5,
)


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("raw")
    match_row = match("m", at_minute(0), PARTICIPANTS)
    accounts = [
        *[
            ("gone", "Gone", "EU", at_minute(0)),
            ("gone", "Sold", "EU", at_minute(1)),
            ("gone", None, None, at_minute(2)),
        ]
        * 2,
        *[("ana", None, None, at_minute(0)), ("ana", "Sold", "EU", at_minute(3))],
        *[
            ("Gone", None, None, at_minute(1)),
            ("Gone", None, "EU", at_minute(1)),
            ("idle", None, None, at_minute(4)),
        ],
    ]
    lookups = [
        (1, "Gone#EU"),
        (1, "Gone#EU"),
        (2, "Sold#EU"),
        (3, "gone#EU"),
        (4, None),
    ]
    line_contents = [
        match_row,
        UNDATED_MATCH_TEMPLATE % (r'"gone"', '"Gone"'),
        '{"puuid": "gone"',
        None,
        " ",
        '{"status": 429}',
    ]
    append_rows(folder, "accounts", accounts)
    append_rows(
        folder,
        "lookups",
        [(request_id, at_minute(0), handle) for request_id, handle in lookups],
    )
    append_rows(
        folder,
        "matches",
        [
            match_row,
            match_row,
            ("failed", None, None),
            match("empty", at_minute(0), None),
        ],
    )
    append_rows(folder, "match_index", make_match_index([match_row]))
    append_rows(
        folder,
        "match_lines",
        [make_line(*indexed_line) for indexed_line in enumerate(line_contents)],
    )
    return Tables(spark, folder)


def content(tables, name):
    df = tables.spark.read.parquet(tables.path(name))
    return df.schema, sorted(map(repr, df.collect()))


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_erasure_changes_only_rows_and_participants_of_closed_accounts(
    spark, raw, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "PIECE_ROWS", 1)
    main(
        ["erase", raw.folder, f"{tmp_path}/cleaned", "--receipt", f"{tmp_path}/receipt"]
    )
    cleaned = Tables(spark, tmp_path / "cleaned")

    receipt = rows(spark.read.parquet(f"{tmp_path}/receipt"))
    assert receipt == [
        ("gone", at_minute(2), 6, 2, 2, 4, 3),
        ("idle", at_minute(4), 1, 0, 0, 0, 0),
    ]
    assert (
        rows(cleaned.read("accounts"), "player_id") == [("Gone",)] * 2 + [("ana",)] * 2
    )
    assert rows(cleaned.read("match_index"), "player_id") == [("Gone",), ("ana",)]
    assert rows(cleaned.read("lookups"), "request_id") == [(2,), (3,), (4,)]
    redacted_match = match("m", at_minute(0), ANONYMIZED_PARTICIPANTS)
    expected_df = make_df(
        spark,
        "matches",
        [
            redacted_match,
            redacted_match,
            ("failed", None, None),
            match("empty", at_minute(0), None),
        ],
    )
    assert rows(cleaned.read("matches")) == rows(expected_df)
    expected_lines = {
        0: make_line(0, redacted_match)[-1],
        1: UNDATED_MATCH_TEMPLATE % ("null", "null"),
        3: None,
        4: " ",
        5: '{"status": 429}',
    }
    assert (
        collect_as_dict(cleaned.read("match_lines"), "line_id", "line")
        == expected_lines
    )
    assert all(
        content(cleaned, name)[0] == content(raw, name)[0] for name in RECEIPT_COLUMNS
    )


def test_erasure_is_idempotent_and_preserves_meta_and_other_histories(
    spark, raw, tmp_path
):
    erased_once = Tables(spark, tmp_path / "once")
    erased_twice = Tables(spark, tmp_path / "twice")
    erase_closed_accounts(raw, erased_once.folder)
    assert erase_closed_accounts(erased_once, erased_twice.folder).isEmpty()
    assert all(
        content(erased_once, name) == content(erased_twice, name)
        for name in RECEIPT_COLUMNS
    )
    before, after = (
        rows(meta.build_meta(tables.read("match_lines"), min_games=0))
        for tables in (raw, erased_once)
    )
    assert before == after != []
    before, after = (
        rows(history.build_history(tables.read("match_index"), tables.matches()))
        for tables in (raw, erased_once)
    )
    assert after == [row for row in before if row[0] != "gone"] != []


def test_verify_erasure_reports_every_table_containing_an_erased_id(spark, raw):
    with pytest.raises(
        IncompleteErasureError,
        match="6 in accounts, 2 in match_index, 4 in matches, 3 in match_lines",
    ):
        verify_erasure(
            raw, PlayerEraser(make_df(spark, "player_id string", [("gone",)]))
        )


def test_erasure_refuses_to_overwrite_source_tables(raw):
    with pytest.raises(ValueError, match="folder of their own"):
        erase_closed_accounts(raw, f"file:{raw.folder}/")


@given(
    st.lists(
        JSON_VALUES
        | st.fixed_dictionaries(
            {"x": JSON_VALUES, "puuid": JSON_VALUES, "name": JSON_VALUES}
        )
    ),
    JSON_VALUES,
    st.sampled_from([None, 1]),
    st.booleans(),
)
def test_redacting_json_text_matches_redacting_parsed_document(
    participants, other_value, indent, ensure_ascii
):
    def serialize(info_participants):
        document = {
            "participants": participants,
            "info": {"other": other_value, "participants": info_participants},
        }
        return json.dumps(document, indent=indent, ensure_ascii=ensure_ascii)

    def redact(participant):
        should_redact = (
            isinstance(participant, dict) and participant.get("puuid") == "gone"
        )
        return (
            participant | dict.fromkeys(participant.keys() & {"puuid", "name"})
            if should_redact
            else participant
        )

    assert redact_players_in_json(
        serialize(participants), ["gone"], "name"
    ) == serialize([redact(participant) for participant in participants])


def test_redacts_every_value_of_a_duplicate_key():
    template = '{"info":{"participants":[{"name":%s,"puuid":%s,"name":%s}]}}'
    assert redact_players_in_json(
        template % ('"Old"', '"gone"', '"New"'), ["gone"], "name"
    ) == template % (("null",) * 3)
