"""Tests that the physical plans of the core jobs keep the properties needed to scale on a large cluster."""

import re
import shutil

import pytest

from pickwise.cli import main
from pickwise.jobs.requests import RequestBatch
from pickwise.jobs.stores import HistoryStore
from pickwise.operators import history, meta, recommender, teams
from pickwise.operators.joins import HotKeys
from pickwise.operators.relational import exprs
from pickwise.plans.datasets import Datasets
from pickwise.plans.index import get_named_queries
from pickwise.rules import CUTOFF
from pickwise.settings import Settings
from tests.support.builders import (
    at_minute,
    champion,
    append_rows,
    make_match_index,
    match,
    make_pick,
)
from tests.support.compare import rows


@pytest.fixture
def data(spark, season):
    return Datasets(spark, season)


@pytest.fixture
def even(spark, tmp_path):
    """Return unskewed datasets: no match has enough index rows to be a hot key, even if every row is sampled."""
    matches = [
        match(
            f"m{n}",
            at_minute(n),
            [make_pick(f"p{(n + seat) % 40}") for seat in range(10)],
        )
        for n in range(60)
    ]
    for table, records in [
        ("matches", matches),
        ("match_index", make_match_index(matches)),
        ("champions", [champion("Archer")]),
    ]:
        append_rows(tmp_path / "even", table, records)
    return Datasets(spark, tmp_path / "even")


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        plan_text = capsys.readouterr().out
        assert not re.search(
            "Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan_text
        )
        return plan_text

    return explain


def get_shuffle_keys(plan_text):
    """Return the partitioning keys of each hash shuffle, from last to first."""
    shuffles = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan_text)
    return [re.sub(r"#\d+L?", "", keys) for keys in shuffles]


def test_meta_parses_json_once_and_shuffles_only_partial_aggregates(data, plan):
    plan_text = plan(meta.build_meta(data.read("match_lines")))
    assert plan_text.count("from_json") == 1
    assert get_shuffle_keys(plan_text) == ["champion, role"]
    assert (
        "partial_count" in plan_text and "ReadSchema: struct<line:string>" in plan_text
    )


def test_match_index_is_limited_before_shuffle_and_join(even, plan):
    plan_text = plan(even.profiles())
    assert get_shuffle_keys(plan_text) == [
        "player_id",
        "match_id",
        "player_id",
        "match_id",
    ]
    assert re.search(
        r"hashpartitioning\(player_id#\d+, \d+\).*\n.*WindowGroupLimit.*50, Partial",
        plan_text,
    )
    assert "explode(info" not in plan_text and "gold_by_seat" not in plan_text


def test_hot_match_is_salted_after_index_deduplication(spark, even, plan):
    hot_match_df = spark.range(50_000).selectExpr(
        "string(id)", "'m0'", "TIMESTAMP_NTZ '2025-05-05'"
    )
    slots_df = history.build_recent_slots(
        even.read("match_index").union(hot_match_df), even.history_matches()
    )
    salted_keys = "match_id, salt"
    assert get_shuffle_keys(plan(slots_df)) == [
        salted_keys,
        "player_id",
        "player_id, match_id",
        salted_keys,
        "match_id",
    ]


def test_hot_key_detection_is_deterministic_at_threshold(spark):
    borderline_df = spark.range(100_000).selectExpr("id % 100 AS key")
    first_run, *other_runs = (
        rows(HotKeys(borderline_df, ["key"])._pieces) for _ in range(3)
    )
    assert 10 < len(first_run) < 90 and other_runs == [first_run, first_run]


def test_bucketed_matches_are_not_shuffled(spark, data, even, plan, tmp_path):
    settings = Settings(bucketed_matches=f"{tmp_path}/buckets")
    for _ in range(2):
        main(
            [
                "bucket-matches",
                data.folder,
                settings.bucketed_matches,
                "--buckets",
                "12",
            ]
        )
    assert get_shuffle_keys(plan(even.slots())) == ["match_id", "player_id", "match_id"]
    assert get_shuffle_keys(
        plan(Datasets(spark, even.folder, settings=settings).slots())
    ) == ["match_id", "player_id"]
    bucketed_data = Datasets(spark, data.folder, settings=settings)
    assert get_shuffle_keys(plan(bucketed_data.picks())) == []
    assert rows(bucketed_data.history()) == rows(data.history())


def test_request_batch_scans_match_index_once(spark, data, monkeypatch, tmp_path):
    scanned_rows = spark.sparkContext.accumulator(0)
    original_read = data.read
    index_df = original_read("match_index")

    def count_rows(batches):
        for batch in batches:
            scanned_rows.add(len(batch))
            yield batch

    instrumented_df = index_df.mapInArrow(count_rows, index_df.schema)
    monkeypatch.setattr(
        data,
        "read",
        lambda name, *args: (
            instrumented_df if name == "match_index" else original_read(name, *args)
        ),
    )
    assert (
        RequestBatch(original_read("lookups"), data)
        .publish_history(str(tmp_path))
        .count()
        > 0
    )
    assert scanned_rows.value == index_df.count()


def test_player_history_lookup_reads_one_partition(spark, even, plan, tmp_path):
    store = HistoryStore(spark, f"{tmp_path}/store")
    store.update("all", even.read("match_index"), even.history_matches())
    player_df = store.history_of("p1")
    all_players_df = store.read()
    shards = [
        {path.split("/")[-2] for path in df.inputFiles()}
        for df in (player_df, all_players_df)
    ]
    assert len(shards[0]) == 1 and len(shards[1]) > 16
    assert "EqualTo(player_id,p1)" in plan(player_df, "formatted")


def test_catalog_queries_do_not_read_matches(spark, season, tmp_path):
    for table in ("champions", "catalog_docs", "catalog_versions", "lane_rules"):
        shutil.copytree(f"{season}/{table}.parquet", tmp_path / f"{table}.parquet")
    for name in (
        "sink_catalog_csv",
        "sink_assets_json",
        "select_catalog_version",
        "project_catalog",
    ):
        assert get_named_queries()[name](spark, str(tmp_path)).count() > 0


def test_candidates_are_pruned_in_join_condition_and_never_shuffled(data, plan):
    plan_text = plan(recommender.recommend(*data.recommender_inputs()))
    post_join_plan, join_plan = plan_text.split("BroadcastHashJoin [role", 1)
    assert re.match(r".* < bar_0#.*NOT array_contains\(pool", join_plan)
    assert "Exchange" not in post_join_plan
    # Only the profiles (once for the threshold pass, once for ranking) and the threshold pass's offers are shuffled.
    assert get_shuffle_keys(plan_text) == ["player_id", "player_id", "role"]


def test_per_match_grouping_reuses_deduplication_shuffle(data, plan):
    matchups_df = teams.lane_matchups(data.matches("champion", "role", "win"))
    assert get_shuffle_keys(plan(matchups_df)) == [
        "role, champion, opponent",
        "match_id",
    ]
    assert "array<struct<championName:string,teamPosition:string,win:boolean>>" in plan(
        matchups_df, "formatted"
    )


def test_rollup_expands_aggregates_to_grouping_sets_without_player_rows(
    spark, data, plan
):
    rollup_df = get_named_queries()["meta_rollup"](spark, data.folder)
    post_expand_plan = re.split(r"Generate .*rolled#", plan(rollup_df))[0]
    assert "player_id" not in post_expand_plan
    picks_df = data.picks("game_mode", "role", "champion", "player_id").where(
        "champion IS NOT NULL"
    )
    agg_exprs = exprs(
        "grouping_id() AS rolled",
        "count(*) AS games",
        "count(DISTINCT player_id) AS players",
    )
    cube_df = picks_df.cube("game_mode", "role", "champion").agg(*agg_exprs)
    assert rows(rollup_df, *cube_df.columns) == rows(cube_df)


def test_rollup_shuffle_partitions_scale_with_input_size(
    spark, data, plan, monkeypatch
):
    query = get_named_queries()["meta_rollup"]
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    default_df = query(spark, data.folder)
    monkeypatch.setattr("pickwise.session.PARTITION_BYTES", data.size("matches") // 20)
    scaled_df = query(spark, data.folder)
    partition_counts = [
        set(re.findall(r"hashpartitioning\(.*, (\d+)\)", plan(df)))
        for df in (default_df, scaled_df)
    ]
    assert partition_counts == [{configured_partitions}, {"20"}]
    assert spark.conf.get("spark.sql.shuffle.partitions") == configured_partitions
    assert rows(scaled_df) == rows(default_df)


def test_cutoff_filter_is_pushed_down_to_scan(spark, season, plan):
    pre_cutoff_data = Datasets(spark, season, before=CUTOFF)
    assert "LessThan(match_ts,2025-06-01" in plan(
        pre_cutoff_data.history(), "formatted"
    )
    assert "LessThan(landed_at,2025-06-01" in plan(
        meta.build_meta(pre_cutoff_data.read("match_lines")), "formatted"
    )
