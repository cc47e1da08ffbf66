"""Tests for parsing, validating and aggregating dump lines. The invalid lines are corrupted on purpose."""

import json
from random import Random

import pytest

from pickwise.jobs import builds
from pickwise.operators import dump, meta
from pickwise.sources.schemas import PICK_COLUMNS
from tests.support.builders import (
    at_minute,
    make_document,
    make_df,
    make_line,
    match,
    make_pick,
)
from tests.support.compare import collect_as_dict, rows

VALID_MATCH_JSON = json.dumps(make_document(*match("m", at_minute(0), [make_pick()])))
MIXED_TYPE_VALUES = (
    None,
    True,
    0,
    -7,
    2**40,
    10**30,
    0.5,
    "",
    "n/a",
    [],
    [{}],
    [[1]],
    {},
    {"a": [1]},
)


def create_match_lines_df(spark, contents):
    return make_df(
        spark,
        "match_lines",
        [make_line(line_id, content) for line_id, content in enumerate(contents)],
    )


def mutate_json_types(rng, value):
    """Return the JSON value with random elements replaced by values of arbitrary type and random keys dropped."""
    if rng.random() < 0.06:
        return rng.choice(MIXED_TYPE_VALUES)
    if isinstance(value, dict):
        return {
            key: mutate_json_types(rng, child)
            for key, child in value.items()
            if rng.random() < 0.97
        }
    return (
        [mutate_json_types(rng, child) for child in value]
        if isinstance(value, list)
        else value
    )


def mutate_one_character(rng, text):
    """Return the text with at most one character deleted, inserted or replaced."""
    index = rng.randrange(len(text))
    return (
        text[:index]
        + rng.choice(["", *'{}[]",:\\0 \t'])
        + text[index + rng.randrange(2) :]
    )


def parse_picks_in_python(text):
    try:
        participants = json.loads(text)["info"]["participants"]
    except (ValueError, LookupError, TypeError):
        return []
    picks = []
    for seat, participant in enumerate(
        participants if isinstance(participants, list) else []
    ):
        if isinstance(participant, dict):
            win = participant.get("win")
            kills = participant.get("kills")
            is_int32 = type(kills) is int and abs(kills) < 2**31
            picks.append(
                (seat, win if type(win) is bool else None, kills if is_int32 else None)
            )
    return picks


def test_picks_from_fuzzed_lines_match_python_parser(spark):
    rng = Random(0)
    valid_document = make_document(
        *match("m", at_minute(0), [make_pick(kills=n) for n in range(3)])
    )
    lines = [json.dumps(mutate_json_types(rng, valid_document)) for _ in range(5_000)]
    lines += [mutate_one_character(rng, line) for line in lines]
    expected = [
        (line_id, *pick)
        for line_id, line in enumerate(lines)
        for pick in parse_picks_in_python(line)
    ]
    picks_df = dump.dump_picks(dump.parse_lines(create_match_lines_df(spark, lines)))
    assert (
        set(rows(picks_df, "line_id", "seat", "win", "kills")) ^ set(expected) == set()
    )


@pytest.mark.parametrize("columns", [["win"], ["champion", "kills"], PICK_COLUMNS])
def test_assigns_first_matching_rejection_reason_regardless_of_selected_columns(
    spark, columns
):
    expected_reasons = {
        VALID_MATCH_JSON: None,
        f"\t{VALID_MATCH_JSON} ": None,
        VALID_MATCH_JSON.replace('"kills": 1', '"kills": "n/a"'): None,
        VALID_MATCH_JSON.replace(
            '"kills": 1', '"kills": "n/a", "extra": 1, "extra": 2'
        ): None,
        None: "blank",
        " \t\r\n": "blank",
        VALID_MATCH_JSON[:-1]: "malformed",
        VALID_MATCH_JSON + "}": "malformed",
        VALID_MATCH_JSON + '],"y":[1': "malformed",
        VALID_MATCH_JSON + '],"closed":true}<html>': "malformed",
        VALID_MATCH_JSON + ',{"_seal":0}]}': "malformed",
        f'1],"values":[{VALID_MATCH_JSON},{VALID_MATCH_JSON}': "malformed",
        f"{VALID_MATCH_JSON},{VALID_MATCH_JSON}": "malformed",
        f"[{VALID_MATCH_JSON}]": "malformed",
        VALID_MATCH_JSON.replace('"', "'"): "malformed",
        "null": "malformed",
        "<html>": "malformed",
        "{}": "no_picks",
        '{"info": {"participants": [null, 3]}}': "no_picks",
        '{"info": {"participants": {"win": true}}}': "no_picks",
        '{"metadata": 1, "info": {"participants": [{}]}}': "no_match_id",
        VALID_MATCH_JSON.replace('"gameCreation": ', '"gameCreation": 0.'): "no_time",
    }
    parsed_df = dump.parse_lines(
        create_match_lines_df(spark, expected_reasons), columns
    )
    assert collect_as_dict(parsed_df, "line", "reason") == expected_reasons


def test_type_mismatch_nulls_only_the_affected_field(spark):
    participants = [
        make_pick(kills="n/a"),
        None,
        "stray",
        make_pick(win="true", deaths="2", assists=1.5),
        make_pick(kills=2**40),
    ]
    picks_df = dump.dump_picks(
        dump.parse_lines(
            create_match_lines_df(spark, [match("m", at_minute(0), participants)])
        )
    )
    assert rows(picks_df, "seat", "champion", "win", "kills", "deaths", "assists") == [
        (0, "Archer", True, None, 1, 1),
        (3, "Archer", None, 1, None, None),
        (4, "Archer", True, None, 1, 1),
    ]


def test_meta_groups_by_individual_position_and_counts_null_results_as_losses(spark):
    participants = [
        make_pick(teamPosition="JUNGLE"),
        make_pick(win=None),
        make_pick(champion=None),
        make_pick(role=None),
        make_pick(role=""),
    ]
    meta_df = meta.build_meta(
        create_match_lines_df(spark, [match("m", at_minute(0), participants)]),
        min_games=0,
    )
    assert rows(meta_df) == [
        ("Archer", None, 1, 1),
        ("Archer", "", 1, 1),
        ("Archer", "TOP", 0.5, 2),
    ]


def test_min_games_threshold_is_exclusive_and_counts_duplicates(spark):
    two_pick_match = match(
        "m", at_minute(0), [make_pick(), make_pick(champion="Witch")]
    )
    one_pick_match = match("m", at_minute(0), [make_pick()])
    assert rows(
        meta.build_meta(
            create_match_lines_df(spark, [two_pick_match] * 100 + [one_pick_match])
        )
    ) == [("Archer", "TOP", 1, 101)]


def test_publish_meta_reads_jsonl_and_overwrites_on_rerun(spark, tmp_path):
    (tmp_path / "dump.jsonl").write_text(
        f"{VALID_MATCH_JSON}\n\n{VALID_MATCH_JSON[:50]}\r\n{VALID_MATCH_JSON}"
    )
    for _ in range(2):
        meta_df = builds.publish_meta(
            spark, f"{tmp_path}/dump.jsonl", f"{tmp_path}/meta", min_games=1
        )
        assert rows(meta_df) == [("Archer", "TOP", 1, 2)]


def test_triage_writes_each_line_unchanged_to_exactly_one_table(spark, tmp_path):
    for _ in range(2):
        quarantined_df = builds.triage_dump(
            create_match_lines_df(spark, [VALID_MATCH_JSON, " <html> ", None]),
            str(tmp_path),
        )
    assert collect_as_dict(quarantined_df, "line", "reason") == {
        " <html> ": "malformed",
        None: "blank",
    }
    assert rows(
        spark.read.parquet(f"{tmp_path}/verdict=accepted"), "line_id", "line"
    ) == [(0, VALID_MATCH_JSON)]


def test_rebuilding_one_patch_preserves_other_partitions(spark, tmp_path):
    matches = [
        match("m", at_minute(0), [make_pick()], gameVersion=version)
        for version in ("15.1.1", "15.10.1", "dev")
    ]
    builds.publish_patch_meta(create_match_lines_df(spark, matches), str(tmp_path))
    patch_meta_df = builds.publish_patch_meta(
        create_match_lines_df(spark, matches * 2), str(tmp_path), patch="15.10"
    )
    assert collect_as_dict(patch_meta_df, "patch", "games") == {
        "15.1": 1,
        "15.10": 2,
        None: 1,
    }
