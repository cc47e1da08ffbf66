"""Tests for reports built from the serving stores and from raw files, using hand-verified synthetic matches."""

import json

import pytest

from pickwise.cli import main
from pickwise.jobs.file_reports import publish_reports_from_files
from pickwise.jobs.serving import ServingStores
from pickwise.jobs.stores import AccountStore, HistoryStore
from pickwise.operators import dump
from pickwise.sources import files
from pickwise.sources.tables import Tables
from tests.support.builders import (
    at_minute,
    champion,
    append_rows,
    make_df,
    make_match_index,
    make_line,
    match,
    make_pick,
)
from tests.support.compare import collect_as_dict, rows


def write_input_file(folder, **content):
    for table in ("matches", "match_lines", "match_index", "accounts"):
        append_rows(folder, table, content.get(table, []))
    return str(folder)


def read_reports_by_key(folder, key):
    lines = [
        line
        for part in folder.glob("part-*")
        for line in part.read_text(encoding="utf-8").splitlines()
    ]
    return {report[key]: report for report in map(json.loads, lines)}


def run(folder, command):
    main([arg.replace("@", f"{folder}/") for arg in command.split()])


def test_late_documents_update_stored_histories_without_reindexing(
    spark, tmp_path, monkeypatch
):
    stores = ServingStores(spark, f"{tmp_path}/stores")
    failed, missing = (
        match(match_id, at_minute(0), [make_pick(kills=7)])
        for match_id in ("failed", "missing")
    )

    def apply_batch(batch_id, **content):
        stores.update(
            batch_id, Tables(spark, write_input_file(tmp_path / batch_id, **content))
        )
        return rows(
            stores.histories.history_of("ana", "recovered"),
            "match_id",
            "kills",
            "recovered",
        )

    assert (
        apply_batch(
            "listed",
            matches=[("failed", None, None)],
            match_index=make_match_index([failed, missing]),
        )
        == []
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HistoryStore, "update", lambda *_: 1 / 0)
        apply_batch("dumped", match_lines=[make_line(0, failed), make_line(1, missing)])
    assert apply_batch("dumped") == [("failed", 7, True), ("missing", 7, True)]
    refetched = [
        ("failed", None, None),
        match("missing", at_minute(0), [make_pick(kills=9)]),
    ]
    assert apply_batch("fetched", matches=refetched) == [
        ("failed", 7, True),
        ("missing", 9, False),
    ]
    assert collect_as_dict(stores.matches.read(), "match_id", "picks") == {
        "failed": 1,
        "missing": 1,
    }
    assert stores.picks.read().count() == 2


@pytest.mark.parametrize("order", [("old", "new"), ("new", "old")])
def test_handle_resolves_to_active_account_that_currently_owns_it(
    spark, tmp_path, order
):
    batches = {
        "old": [
            ("ana", "Shared", "EU", at_minute(0)),
            ("bo", "Shared", "EU", at_minute(1)),
            ("cy", "Cy", "EU", at_minute(0)),
        ],
        "new": [
            ("bo", "Bo", "EU", at_minute(2)),
            ("cy", None, None, at_minute(2)),
            ("di", "Bo", "EU", at_minute(2)),
        ],
    }
    store = AccountStore(spark, str(tmp_path))
    for batch_id in order:
        store.upsert(batch_id, make_df(spark, "accounts", batches[batch_id]))
    assert rows(store.owners()) == [("Bo#EU", "bo"), ("Shared#EU", "ana")]
    assert rows(store.owner_of("Shared#EU")) == [("Shared#EU", "ana")]
    assert rows(store.owner_of("Cy#EU")) == []


def test_requests_are_served_from_stores_without_raw_inputs(spark, tmp_path):
    api_match = match("a", at_minute(0), [make_pick(kills=2)])
    dump_match = match(
        "b", at_minute(1), [make_pick(kills=5), make_pick("bo", "Witch")]
    )
    accounts = [
        ("ana", "Old", "EU", at_minute(0)),
        ("ana", "Ana", "EU", at_minute(1)),
        ("cy", "Cy", "EU", at_minute(0)),
    ]
    tables = {
        "matches": [api_match],
        "match_lines": [make_line(0, dump_match)],
        "match_index": make_match_index([api_match, dump_match]),
    }
    write_input_file(tmp_path / "data", accounts=accounts, **tables)
    lookups = [
        (request_id, at_minute(0), handle)
        for request_id, handle in enumerate(["Ana#EU", "Old#EU", "Cy#EU", "Ana"])
    ]
    append_rows(tmp_path / "serving", "lookups", lookups * 2)
    append_rows(
        tmp_path / "serving", "champions", [champion("Archer"), champion("Witch")]
    )
    (tmp_path / "assets.json").write_text("{}")
    (tmp_path / "settings.toml").write_text("min_games = 0")
    run(tmp_path, "update-stores @data @stores first --settings @settings.toml")
    run(tmp_path, "report @serving @stores/meta @assets.json @all --stores @stores")
    run(
        tmp_path,
        "report @serving @stores/meta @assets.json @one --stores @stores --handle Ana#EU",
    )

    reports = read_reports_by_key(tmp_path / "all/reports", "request_id")
    assert reports == read_reports_by_key(tmp_path / "one/reports", "request_id")
    assert [
        reports[0][field] for field in ("player_id", "history_games", "recovered_games")
    ] == ["ana", 2, 1]
    assert (
        reports[0]["profile"]["kills"],
        reports[0]["recommendations"][0]["champion"],
    ) == (3.5, "Witch")
    rejected_df = files.read_rejected_requests(
        spark, f"{tmp_path}/all/rejected_requests"
    )
    assert collect_as_dict(rejected_df, "request_id", "reason") == {
        1: "unknown_account",
        2: "empty_history",
        3: "bad_handle",
    }


def test_meta_from_stored_picks_equals_meta_from_dump(spark, season, tmp_path):
    run(tmp_path, f"meta {season}/match_lines.parquet @direct")
    run(tmp_path, f"picks {season}/match_lines.parquet @picks")
    run(tmp_path, "meta @picks @derived --from-picks")
    direct, derived = (
        rows(files.read_meta(spark, f"{tmp_path}/{name}"))
        for name in ("direct", "derived")
    )
    assert direct == derived != []


def test_builds_report_per_player_from_raw_files(spark, tmp_path):
    def make_json_line(match_id, start_ms, *participants):
        document = {
            "id": match_id,
            "at": start_ms,
            "info": {"participants": participants},
        }
        return json.dumps(document).replace("gameName", "nick")

    duplicates = [
        make_json_line("new", 2, make_pick(gameName=" A;na ", kills=kills))
        for kills in (9, 30, 20)
    ]
    older_line = make_json_line(
        "old",
        1,
        make_pick(kills=1),
        make_pick("bo", "Witch"),
        make_pick("cy", "Ghost", ""),
        make_pick("di", kills="n/a"),
    )
    input_files = {
        "dump/a.jsonl": "\n".join([duplicates[1], older_line, "<html>"]),
        "dump/b.jsonl": "\n".join([duplicates[2], duplicates[0]]),
        "catalog.csv": "a;b;c;d;e;f;g\nArcher;TOP;Scout;5;5;5;5\nWitch;TOP;;5;5;5;5",
        "download.json": json.dumps(
            {"data": {"Witch": {"id": "Witch", "name": "Witch"}}}, indent=1
        ),
        "settings.toml": 'min_games = 0\n[document_fields]\nname = "nick"\nmatch_id = "id"\nstarted = "at"',
    }
    (tmp_path / "dump").mkdir()
    for name, content in input_files.items():
        (tmp_path / name).write_text(content)
    run(
        tmp_path,
        "report-files @dump @catalog.csv @download.json @out --settings @settings.toml",
    )
    run(
        tmp_path,
        "report-players @out/history @catalog.csv @out/meta @out/assets @again",
    )

    reports = read_reports_by_key(tmp_path / "out/reports", "player_id")
    assert reports == read_reports_by_key(tmp_path / "again", "player_id") and set(
        reports
    ) == {"ana", "bo", "cy"}
    ana, cy = reports["ana"], reports["cy"]
    assert (ana["name"], ana["history_games"], ana["profile"]["kills"]) == (
        " A;na ",
        2,
        10.5,
    )
    (recommendation,) = ana["recommendations"]
    assert (
        recommendation["champion"],
        recommendation["score"],
        recommendation["tags"],
    ) == ("Witch", 0.9693, None)
    assert recommendation["icon"].endswith("/Witch.png")
    assert (cy["roles"], cy["profile"]["attack"], cy["recommendations"]) == (
        [None],
        None,
        [],
    )
    assert (
        collect_as_dict(
            files.read_meta(spark, f"{tmp_path}/out/meta"), "champion", "games"
        )["Archer"]
        == 5
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/out/rejected_lines"), "reason", "line"
    ) == [("malformed", "<html>")]
    assert rows(
        spark.read.parquet(f"{tmp_path}/out/skipped_matches"), "player_id", "field"
    ) == [("di", "kills")]


def test_deduplication_carries_raw_text_only_for_length_ties(
    spark, tmp_path, monkeypatch
):
    kills_by_match = {
        "once": [1],
        "repeated": [2, 2],
        "longer": [3, 40],
        "tied": [70, 5, 50, 60, 70],
    }
    raw_lines = {
        (name, count): make_line(
            0, match(name, at_minute(0), [make_pick(name, kills=count)])
        )[-1]
        for name, counts in kills_by_match.items()
        for count in counts
    }
    input_files = {
        "dump.jsonl": "\n".join(
            raw_lines[name, count]
            for name, counts in kills_by_match.items()
            for count in counts
        ),
        "catalog.csv": "a;b;c;d;e;f;g\nArcher;TOP;Scout;5;5;5;5",
        "download.json": json.dumps({"data": {}}),
    }
    for name, content in input_files.items():
        (tmp_path / name).write_text(content)
    dedup_inputs = []
    deduplicate = dump.longest_copies
    monkeypatch.setattr(
        dump,
        "longest_copies",
        lambda parsed_df: dedup_inputs.append(parsed_df) or deduplicate(parsed_df),
    )
    reports_df = publish_reports_from_files(
        spark, *[f"{tmp_path}/{name}" for name in (*input_files, "out")]
    )

    assert collect_as_dict(reports_df, "player_id", "profile.kills") == {
        "once": 1,
        "repeated": 2,
        "longer": 40,
        "tied": 50,
    }
    retained_lines = {
        line for (line,) in rows(dedup_inputs[0].filter("line IS NOT NULL"), "line")
    }
    assert retained_lines == {raw_lines["tied", count] for count in (50, 60, 70)}
