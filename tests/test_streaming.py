"""Tests for streaming jobs with late data, duplicates and failures. The job restarts for every input batch."""

import pytest
from pyspark.errors import StreamingQueryException

from pickwise.sources import merge_table
from pickwise.streaming.backfill import backfill
from pickwise.streaming.dump import DumpIntake, LiveMeta
from pickwise.streaming.lookups import LookupFollowups, LookupService, prepare_answers
from pickwise.streaming.matches import DailyPicks, LiveProfiles, PlaySessions
from tests.support.builders import (
    at_minute,
    champion,
    append_rows,
    make_df,
    make_line,
    match,
    make_pick,
)
from tests.support.compare import collect_as_dict, rows

MINUTES_PER_WEEK = 7 * 24 * 60
OWNERS_SCHEMA = "handle string, player_id string"


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Append input rows and run a job; with `fail_at`, a first attempt fails 'before' or 'after' its commit."""
    monkeypatch.setattr(merge_table, "COMPACT_EVERY", 2)

    def run_to_completion(job):
        job.follow(f"{tmp_path}/data").awaitTermination()
        return job

    def append_and_run(job_cls, *input_batches, fail_at=None, **options):
        for table_name, input_rows in zip(job_cls.inputs, input_batches, strict=True):
            append_rows(tmp_path / "data", table_name, input_rows)
        if fail_at:
            failing_job = job_cls(spark, f"{tmp_path}/job", **options)
            commit = failing_job.table.apply

            def inject_failure(*args):
                if fail_at == "after":
                    commit(*args)
                raise RuntimeError("stopped on purpose")

            failing_job.table.apply = inject_failure
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                run_to_completion(failing_job)
        return run_to_completion(job_cls(spark, f"{tmp_path}/job", **options))

    return append_and_run


def test_live_meta_accumulates_picks_below_threshold(feed):
    document = match("m", at_minute(0), [make_pick()])
    assert (
        rows(
            feed(
                LiveMeta, [make_line(1, document)], fail_at="after", min_games=2
            ).read()
        )
        == []
    )
    job = feed(
        LiveMeta,
        [make_line(2, document), make_line(3, document)],
        fail_at="before",
        min_games=2,
    )
    assert rows(job.read()) == [("Archer", "TOP", 1, 3)]


def test_dump_intake_keeps_latest_by_ingestion_time_regardless_of_batch_order(feed):
    newer = match("m", at_minute(0), [make_pick()])
    older = match("m", at_minute(0), [make_pick(), make_pick("bo")])
    feed(
        DumpIntake,
        [make_line(1, newer, at_minute(9)), make_line(2, "")],
        fail_at="before",
    )
    job = feed(DumpIntake, [make_line(3, older, at_minute(5))])
    assert rows(job.read(), "line_id", "picks", "copies", "first_landed") == [
        (1, 1, 2, at_minute(5))
    ]
    assert collect_as_dict(job.quarantine.read(), "line_id", "reason") == {2: "blank"}


def test_daily_picks_count_each_match_once_by_event_date_even_when_late(feed):
    early = match("early", at_minute(0), [make_pick()])
    late = match("late", at_minute(1), [make_pick(win=False)])
    feed(
        DailyPicks,
        [early, early, match("undated", None, [make_pick()])],
        fail_at="after",
    )
    feed(
        DailyPicks,
        [match("next year", at_minute(52 * MINUTES_PER_WEEK), [make_pick()])],
    )
    job = feed(DailyPicks, [early, late], fail_at="before")
    assert rows(job.read()) == [
        (at_minute(0).date(), "Archer", 2, 1),
        (at_minute(52 * MINUTES_PER_WEEK).date(), "Archer", 1, 1),
    ]


def test_profiles_use_event_time_and_are_deleted_when_no_valid_match_remains(
    spark, feed
):
    options = {
        "champions": make_df(spark, "champions", [champion("Archer")]),
        "length": 2,
    }
    first_match = match("m2", at_minute(2), [make_pick(kills=2), make_pick("bo")])
    job = feed(
        LiveProfiles,
        [first_match, match("undated", None, [make_pick(kills=8)])],
        **options,
    )
    assert collect_as_dict(job.read(), "player_id", "kills") == {"ana": 5, "bo": 1}
    invalid_matches = [
        match(f"m{n}", at_minute(n), [make_pick("bo", kills=None)]) for n in (3, 4)
    ]
    older_matches = [match(f"m{n}", at_minute(n), [make_pick(kills=n)]) for n in (0, 1)]
    job = feed(
        LiveProfiles,
        [first_match, *invalid_matches, *older_matches],
        fail_at="before",
        **options,
    )
    assert collect_as_dict(job.read(), "player_id", "kills") == {"ana": 1.5}


def test_late_match_merges_sessions_or_moves_session_start(feed):
    def make_index_rows(*minutes):
        return [("ana", f"m{minute}", at_minute(minute)) for minute in minutes]

    assert (
        feed(PlaySessions, make_index_rows(-MINUTES_PER_WEEK, 0, 180, 271, 1000))
        .read()
        .count()
        == 5
    )
    job = feed(PlaySessions, make_index_rows(90, 0, 950), fail_at="before")
    assert rows(job.read().drop("player_id")) == [
        (at_minute(-MINUTES_PER_WEEK), at_minute(-MINUTES_PER_WEEK), 1),
        (at_minute(0), at_minute(180), 3),
        (at_minute(271), at_minute(271), 1),
        (at_minute(950), at_minute(1000), 2),
    ]
    job = feed(PlaySessions, make_index_rows(-1, 1090))
    assert collect_as_dict(job.read(), "session_start", "games") == {
        at_minute(-MINUTES_PER_WEEK): 1,
        at_minute(-1): 4,
        at_minute(271): 1,
        at_minute(950): 3,
    }


def test_each_request_is_answered_exactly_once(spark, feed):
    owners_df = make_df(
        spark, OWNERS_SCHEMA, [("A#", "ana"), ("B#", "bo"), ("C#", "cy")]
    )
    recommendations_df = make_df(
        spark, "player_id string, rank int, champion string", [("ana", 1, "Witch")]
    )
    answers_df = prepare_answers(
        owners_df,
        make_df(spark, "player_id string", [("ana",), ("bo",)]),
        recommendations_df,
    )
    lookups = [
        (request_id, at_minute(0), handle)
        for request_id, handle in enumerate(["A#", "B#", "C#", "D#", None])
    ]
    feed(LookupService, lookups[:3] * 2, fail_at="before", answers=answers_df)
    job = feed(LookupService, lookups, answers=answers_df)
    assert rows(job.read(), "request_id", "status", "first_champion") == [
        (0, "ok", "Witch"),
        (1, "no_candidates", None),
        (2, "no_history", None),
        (3, "unknown_account", None),
        (4, "bad_handle", None),
    ]


def test_followup_join_handles_either_arrival_order_across_weeks(spark, feed):
    owners_df = make_df(spark, OWNERS_SCHEMA, [("A#", "ana")])
    early_lookup, late_lookup = (1, at_minute(-10), "A#"), (
        2,
        at_minute(5 * MINUTES_PER_WEEK - 0.5),
        "A#",
    )
    early_match = match(
        "early", at_minute(5 * MINUTES_PER_WEEK), [make_pick(), make_pick()]
    )
    late_match = match("late", at_minute(49), [make_pick()])
    assert (
        rows(
            feed(
                LookupFollowups, [early_lookup], [early_match], owners=owners_df
            ).read()
        )
        == []
    )
    matches = [
        early_match,
        late_match,
        match("an hour on", at_minute(50), [make_pick()]),
    ]
    job = feed(
        LookupFollowups,
        [early_lookup, late_lookup],
        matches,
        fail_at="before",
        owners=owners_df,
    )
    assert rows(job.read(), "request_id", "match_id", "wait_seconds") == [
        (1, "late", 3540),
        (2, "early", 30),
    ]


def test_backfill_runs_multiple_batches_and_preserves_session_config(
    spark, season, tmp_path
):
    job = LiveMeta(spark, str(tmp_path))
    backfill(job, season)
    assert job.table.batches() == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_large_backfill_increases_batch_count_not_batch_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pickwise.streaming.backfill.BATCH_BYTES", 1)
    for line_id in range(5):
        append_rows(
            tmp_path,
            "match_lines",
            [make_line(line_id, match("m", at_minute(0), [make_pick()]))],
        )
    job = LiveMeta(spark, f"{tmp_path}/job", min_games=0)
    assert rows(backfill(job, str(tmp_path)), "games") == [(5,)]
    assert len(job.table.batches()) == 5
