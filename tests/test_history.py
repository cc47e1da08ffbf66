"""Tests for resolving handles and building player histories from match documents."""

from pickwise.operators import accounts, history
from tests.support.builders import (
    at_minute,
    make_df,
    make_match_index,
    match,
    make_pick,
)
from tests.support.compare import collect_as_dict, rows


def history_of(spark, matches):
    index_df = make_df(spark, "match_index", make_match_index(matches))
    matches_df = make_df(spark, "matches", matches)
    return history.build_history(index_df, matches_df)


def test_invalid_match_counts_toward_history_limit(spark):
    matches = [
        match(f"m{n:02}", at_minute(n), [make_pick(kills=None if n == 30 else 1)])
        for n in range(51)
    ]
    match_ids = rows(history_of(spark, matches * 2), "match_id")
    assert match_ids == [(f"m{n:02}",) for n in range(1, 51) if n != 30]


def test_timestamp_ties_are_broken_by_match_id(spark):
    matches = [match(f"m{n:02}", at_minute(0), [make_pick()]) for n in range(52)]
    assert rows(history_of(spark, matches), "match_id")[0] == ("m02",)


def test_uses_first_matching_participant_and_accepts_empty_role(spark):
    participants = [
        None,
        make_pick(teamPosition="", kills=15, deaths=8, assists=14),
        make_pick(champion="Witch"),
    ]
    history_df = history_of(spark, [match("m", at_minute(0), participants)])
    assert rows(history_df, "champion", "role", "win", "kda") == [
        ("Archer", None, 1, 3.62)
    ]


def test_reports_reason_for_each_skipped_match(spark):
    matches = [
        ("failed", at_minute(0), None),
        match("empty", at_minute(0), []),
        match("only nulls", at_minute(0), [None]),
        match("others", at_minute(0), [make_pick("bo")]),
        match(
            "gaps",
            at_minute(0),
            [make_pick(visionScore=None, deaths=None), make_pick()],
        ),
        match("sound", at_minute(0), [make_pick()]),
    ]
    index_df = make_df(
        spark,
        "match_index",
        [("ana", match_id, at_minute(0)) for match_id, *_ in [("lost",), *matches]],
    )
    matches_df = make_df(spark, "matches", matches)
    skipped_df = history.find_skipped_matches(
        history.build_recent_slots(index_df, matches_df)
    )
    assert rows(skipped_df, "match_id", "reason", "field") == [
        ("empty", "no_participants", None),
        ("failed", "no_participants", None),
        ("gaps", "null_field", "deaths"),
        ("lost", "no_document", None),
        ("only nulls", "player_absent", None),
        ("others", "player_absent", None),
    ]


def test_handle_resolves_to_latest_owner(spark):
    account_log = [
        ("old", "Ana", "EU", at_minute(0)),
        ("b", "Ana", "EU", at_minute(1)),
        ("a", "Ana", "EU", at_minute(1)),
    ]
    account_log += [("a", None, None, at_minute(2)), ("odd", "x#y", "z", at_minute(0))]
    lookups = [
        (request_id, at_minute(0), handle)
        for request_id, handle in enumerate(["Ana#EU", "ana#EU", "x#y#z", None])
    ]
    resolved_df = accounts.resolve_handles(
        make_df(spark, "lookups", lookups * 2), make_df(spark, "accounts", account_log)
    )
    assert collect_as_dict(resolved_df, "request_id", "player_id") == {
        0: "a",
        1: None,
        2: None,
        3: None,
    }
    assert rows(resolved_df, "request_id", "status") == [
        (0, "ok"),
        (1, "unknown_account"),
        (2, "bad_handle"),
        (3, "bad_handle"),
    ]
