"""Tests that incremental stores match a full rebuild regardless of batch boundaries or replays."""

from datetime import date, datetime

import pytest

from pickwise.jobs.stores import (
    AccountStore,
    HistoryStore,
    MatchStore,
    MetaStore,
    ServingTable,
)
from pickwise.operators import dump, history, meta
from pickwise.operators.picks import distinct_matches
from pickwise.sources import schemas
from pickwise.sources.merge_table import KeyedTable
from tests.support.builders import (
    at_minute,
    make_df,
    make_match_index,
    make_line,
    match,
    make_pick,
)
from tests.support.compare import collect_as_dict, rows


def test_meta_accumulates_picks_below_threshold_and_skips_applied_months(
    spark, tmp_path
):
    document = match("m", at_minute(0), [make_pick()])
    lines = [
        make_line(month, document, datetime(2025, month, 1)) for month in (1, 2, 3)
    ]
    lines.append(make_line(9, "<html>", datetime(2025, 5, 31, 23, 59)))
    for batch_lines in (lines[:2], lines, lines):
        store = MetaStore(spark, str(tmp_path), min_games=1)
        store.apply_deliveries(make_df(spark, "match_lines", batch_lines))
    games_by_month = collect_as_dict(store.read_published(), "batch_month", "games")
    assert games_by_month == {
        date(2025, 2, 1): 2,
        date(2025, 3, 1): 3,
        date(2025, 5, 1): 3,
    }


def test_month_split_across_batches_equals_full_build_and_replay_is_idempotent(
    spark, tmp_path
):
    document = match("m", at_minute(0), [make_pick()])
    ingestion_times = [
        datetime(2025, 1, 2),
        datetime(2025, 1, 20),
        datetime(2025, 2, 2),
        datetime(2025, 1, 2),
    ]
    lines = [
        make_line(line_id, document, ingested_at)
        for line_id, ingested_at in enumerate(ingestion_times)
    ]
    store = MetaStore(spark, str(tmp_path), min_games=0)
    for batch_lines, expected_games in [
        (lines[:1], [1]),
        (lines[1:3], [2, 3]),
        (lines, [3, 4]),
        (lines[1:], [3, 4]),
    ]:
        store.apply_deliveries(make_df(spark, "match_lines", batch_lines))
        assert [
            count for _, count in rows(store.read_published(), "batch_month", "games")
        ] == expected_games
    expected_df = meta.build_meta(make_df(spark, "match_lines", lines), min_games=0)
    assert rows(
        store.read_published().filter("month(batch_month) = 2"), *expected_df.columns
    ) == rows(expected_df)


def test_failure_before_committing_counts_loses_no_lines(spark, tmp_path, monkeypatch):
    lines_df = make_df(
        spark, "match_lines", [make_line(0, match("m", at_minute(0), [make_pick()]))]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("pickwise.sources.merge_table.MergeTable.apply", lambda *_: 1 / 0)
        MetaStore(spark, str(tmp_path), min_games=0).apply_deliveries(lines_df)
    store = MetaStore(spark, str(tmp_path), min_games=0)
    store.apply_deliveries(lines_df)
    assert rows(store.read_published(), "games") == [(1,)]


def test_merge_dump_inserts_and_repairs_without_overwriting_valid_documents(
    spark, tmp_path
):
    store = MatchStore(spark, str(tmp_path))
    store.load(
        "fetched",
        make_df(
            spark,
            "matches",
            [match("sound", at_minute(0), [make_pick()]), ("failed", None, None)],
        ),
    )
    incoming = [
        match(match_id, at_minute(5), [make_pick("bo", kills="n/a")])
        for match_id in ("sound", "failed", "new", "new")
    ]
    lines_df = make_df(
        spark,
        "match_lines",
        [make_line(*line_args) for line_args in enumerate([*incoming, "<html>"])],
    )
    parsed_df = dump.materialize_parsed_lines(lines_df)

    assert rows(store.merge_dump("first", parsed_df)) == [
        ("failed", "repaired", 1),
        ("new", "inserted", 3),
    ]
    assert rows(store.merge_dump("second", parsed_df)) == []
    participant_columns = ["info.participants.puuid", "info.participants.kills"]
    assert rows(store.read(), "match_id", "match_ts", *participant_columns) == [
        ("failed", at_minute(5), ["bo"], [None]),
        ("new", at_minute(5), ["bo"], [None]),
        ("sound", at_minute(0), ["ana"], [1]),
    ]
    assert rows(store.quarantine.changes("first"), "line") == [("<html>",)]


def test_deduplication_shuffles_only_documents_with_duplicate_ids(
    spark, tmp_path, monkeypatch
):
    dedup_inputs = []

    def spy_on(deduplicate):
        return lambda *args: dedup_inputs.append(args[-1]) or deduplicate(*args)

    def get_last_input_ids():
        return [match_id for (match_id,) in rows(dedup_inputs[-1], "match_id")]

    monkeypatch.setattr(
        "pickwise.jobs.stores.distinct_matches", spy_on(distinct_matches)
    )
    monkeypatch.setattr(dump, "latest_copies", spy_on(dump.latest_copies))
    monkeypatch.setattr(KeyedTable, "_newest", spy_on(KeyedTable._newest))
    store = MatchStore(spark, str(tmp_path))
    fetched = [
        match(match_id, at_minute(0), [make_pick(kills=9)])
        for match_id in ("alone", "copied", "copied", "sound")
    ]
    store.load("fetched", make_df(spark, "matches", [*fetched, ("failed", None, None)]))
    assert get_last_input_ids() == ["copied", "copied"]

    match_ids = ("failed", "sound", "new", "twice", "twice")
    lines = [
        make_line(line_id, match(match_id, at_minute(0), [make_pick(kills=line_id)]))
        for line_id, match_id in enumerate(match_ids)
    ]
    rejected_line = make_line(9, match("new", None, [make_pick()]))
    store.merge_dump(
        "dumped",
        dump.materialize_parsed_lines(
            make_df(spark, "match_lines", [*lines, rejected_line])
        ),
    )
    assert get_last_input_ids() == ["failed", "sound", "twice", "twice"]

    documents_df = store.documents_of(
        make_df(
            spark,
            "match_id string",
            [(match_id,) for match_id in ("alone", "copied", *match_ids)],
        )
    )
    assert get_last_input_ids() == ["failed", "failed"]
    assert rows(documents_df, "match_id", "info.participants.kills", "recovered") == [
        ("alone", [9], False),
        ("copied", [9], False),
        ("failed", [0], True),
        ("new", [2], True),
        ("sound", [9], False),
        ("twice", [4], True),
    ]


def test_first_history_batch_writes_no_unused_columns(spark, tmp_path):
    matches = [match("m", at_minute(0), [make_pick()])]
    index_df = make_df(spark, "match_index", make_match_index(matches))
    documents_df = make_df(spark, "matches", matches)
    added_df = HistoryStore(spark, str(tmp_path)).update(
        "first", index_df, documents_df
    )
    written_columns = spark.read.parquet(*added_df.inputFiles()).columns
    assert set(written_columns) - set(added_df.columns) == {
        "seat",
        "skip_reason",
        "recovered",
        "step",
    }


@pytest.mark.parametrize("order", [("old", "new", "old"), ("new", "old")])
def test_stale_record_does_not_overwrite_or_reopen_account(spark, tmp_path, order):
    batches = {
        "old": [
            ("ana", "Old", "EU", at_minute(0)),
            ("bo", "Bo", "EU", at_minute(0)),
            ("cy", None, None, at_minute(1)),
        ],
        "new": [
            ("ana", "New", "EU", at_minute(1)),
            ("bo", None, None, at_minute(1)),
            ("cy", "Cy", None, at_minute(1)),
        ],
    }
    for batch_id in order:
        accounts_df = AccountStore(spark, str(tmp_path)).upsert(
            batch_id, make_df(spark, "accounts", batches[batch_id])
        )
    assert rows(accounts_df) == [
        ("ana", "New", "EU", at_minute(1), at_minute(0)),
        ("cy", "Cy", None, at_minute(1), at_minute(1)),
    ]


def test_incremental_histories_equal_full_rebuild(spark, tmp_path):
    matches = [
        match(f"m{n}", at_minute(n), [make_pick(kills=None if n == 4 else 1)])
        for n in range(6)
    ]
    matches.append(match("alone", at_minute(0), [make_pick("bo")]))
    documents_df = make_df(spark, "matches", matches)
    store = HistoryStore(spark, str(tmp_path), length=3)

    def apply_batch(batch_id, *positions):
        index_df = make_df(
            spark, "match_index", make_match_index([matches[n] for n in positions])
        )
        return collect_as_dict(
            store.update(batch_id, index_df, documents_df), "match_id", "change"
        )

    apply_batch("first", 1, 2, 3, 6)
    assert apply_batch("unusable", 4, 3) == {"m1": "evicted"}
    assert apply_batch("late", 0, 2, 5) == {"m5": "added", "m2": "evicted"}
    assert apply_batch("repeated", 0, 2, 5) == {}
    expected_df = history.build_history(
        make_df(spark, "match_index", make_match_index(matches)), documents_df, length=3
    )
    assert rows(store.read()) == rows(expected_df)
    for player_id in ("ana", "bo", "nobody"):
        assert rows(store.history_of(player_id)) == [
            row for row in rows(expected_df) if row[0] == player_id
        ]


def test_match_with_missing_document_is_backfilled_when_reindexed(spark, tmp_path):
    matches = [match("m", at_minute(0), [make_pick()])]
    store = HistoryStore(spark, str(tmp_path))
    index_df = make_df(spark, "match_index", make_match_index(matches))
    assert (
        rows(store.update("unfetched", index_df, make_df(spark, "matches", []))) == []
    )
    assert rows(
        store.update("fetched", index_df, make_df(spark, "matches", matches)), "change"
    ) == [("added",)]
    assert rows(store.read(), "match_id") == [("m",)]


def test_serving_table_updates_scores_but_change_feed_has_only_rank_changes(
    spark, tmp_path
):
    def make_recommendations(score, *champions):
        ranked_rows = [
            ("ana", rank, name, "TOP", 0.5, 200, score)
            for rank, name in enumerate(champions, 1)
        ]
        return make_df(spark, schemas.RECOMMENDATIONS, ranked_rows)

    table = ServingTable(spark, str(tmp_path))
    new_df = make_recommendations(2, "Archer", "Golem", "Rogue")
    table.replace("old", make_recommendations(1, "Archer", "Witch", "Golem"))
    for batch_id in ("new", "new", "again"):
        table.replace(batch_id, new_df)
    pools_df = make_df(
        spark, "player_id string, pool array<string>", [("ana", ["Witch"])]
    )
    assert rows(table.read(), *new_df.columns) == rows(new_df)
    assert rows(table.publish_feed("again", pools_df)) == []
    assert rows(table.publish_feed("new", pools_df).drop("player_id", "role")) == [
        ("Golem", "moved", 3, 2, False),
        ("Rogue", "added", None, 3, False),
        ("Witch", "dropped", 2, None, True),
    ]
