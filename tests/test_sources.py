"""Tests for file formats, schema validation, scratch storage and incrementally updated tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from pickwise.sources import files, merge_table
from pickwise.sources.buckets import BucketedMatches
from pickwise.sources.merge_table import KeyedTable, MergeTable
from pickwise.sources.scratch import materialize, scratch_path
from pickwise.sources.tables import SchemaMismatch, Tables
from tests.support.builders import at_minute, champion, make_df, match, make_pick
from tests.support.compare import rows
from tests.support.season import EDGE_CASE_NAMES

COUNTS_SCHEMA = "key string, amount bigint"


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    values = [
        *EDGE_CASE_NAMES,
        None,
        '"',
        '""',
        ";",
        " ",
        "#note",
        "a\r\nb",
        "a\rb",
        '\\"',
    ]
    values += ["\0", "\ufeffx", "x" * 9999]
    catalog_df = make_df(
        spark,
        "champions",
        [champion(value, tags=value, magic=None) for value in values],
    )
    files.write_csv(catalog_df.coalesce(1), str(tmp_path))
    assert rows(files.read_catalog_csv(spark, str(tmp_path))) == rows(catalog_df)


def test_reads_hand_edited_catalog_with_crlf_line_endings(spark, tmp_path):
    header = "champion;lane;tags;difficulty;attack;defense;magic"
    (tmp_path / "catalog.csv").write_bytes(
        f"{header}\r\nWitch;;Caster,Scout;8;2;;10\r\n".encode()
    )
    catalog_df = files.read_catalog_csv(spark, f"{tmp_path}/catalog.csv")
    assert rows(catalog_df) == [("Witch", None, "Caster,Scout", 8, 2, None, 10)]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_writer_refuses_to_overwrite_non_spark_output(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        files.write_parquet(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_schema_validation_reports_every_mismatch(spark, tmp_path):
    index_df = make_df(spark, "player_id int, match_id string", [(1, "m")])
    index_df.write.parquet(f"{tmp_path}/match_index.parquet")
    with pytest.raises(SchemaMismatch) as exc_info:
        Tables(spark, str(tmp_path)).check_schemas()
    assert "match_index.player_id should be string but is int" in str(exc_info.value)
    assert "match_index.match_ts should be timestamp_ntz but is missing" in str(
        exc_info.value
    )
    assert "lookups cannot be read" in str(exc_info.value)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_batch_commits_are_idempotent_and_atomic(spark, tmp_path):
    def sum_by_key(counts_df):
        return counts_df.groupBy("key").agg(F.sum("amount").alias("amount"))

    table = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, sum_by_key)
    batch_df = make_df(spark, COUNTS_SCHEMA, [("a", 1)])
    assert rows(table.read()) == []
    table.apply("first", batch_df)
    table.apply("first", batch_df)
    with pytest.raises(PySparkException):
        table.apply(
            "second",
            batch_df.withColumn("amount", raise_error("stopped").cast("bigint")),
        )
    assert rows(table.read()) == [("a", 1)]
    table.apply("second", batch_df)
    assert (rows(table.read()), table.batches()) == ([("a", 2)], ["first", "second"])


def test_compaction_preserves_updates_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge_table, "COMPACT_EVERY", 2)
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    expected = {}
    changes = [
        ("a", 1),
        (None, 2),
        ("a", None),
        ("b", 4),
        (None, 5),
        ("b", None),
        ("a", 7),
    ]
    for batch_id, (key, amount) in enumerate(changes):
        table.apply(
            str(batch_id),
            make_df(
                spark,
                f"{COUNTS_SCHEMA}, deleted boolean",
                [(key, amount, amount is None)],
            ),
        )
        expected[key] = amount
        assert set(rows(table.read())) == {row for row in expected.items() if row[1]}
    assert table.batches() == list("0123456")
    batch_ranges = {
        tuple(Path(path).parent.name.split(".")[:2])
        for path in table.read().inputFiles()
    }
    assert batch_ranges == {("0", "3"), ("4", "5"), ("6", "6")}


def test_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        MergeTable(spark, str(tmp_path), COUNTS_SCHEMA).apply(
            "../elsewhere", make_df(spark, COUNTS_SCHEMA, [])
        )


def test_uncommitted_output_is_not_read_as_empty(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    for reader in (
        files.read_meta,
        files.read_history_csv,
        files.read_assets,
        files.read_reports,
    ):
        with pytest.raises(FileNotFoundError, match="partly written"):
            reader(spark, str(tmp_path))


def test_output_without_success_marker_is_not_read_as_complete(spark, tmp_path):
    files.write_csv(
        make_df(spark, "champions", [("Archer", *[None] * 6)]), str(tmp_path)
    )
    (tmp_path / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="partly written"):
        files.read_catalog_csv(spark, str(tmp_path))
    assert (
        sum(
            files.read_catalog_csv(spark, str(part)).count()
            for part in tmp_path.glob("part-*")
        )
        == 1
    )


def test_existing_reader_sees_newly_committed_batches(spark, tmp_path):
    writer, reader = (MergeTable(spark, str(tmp_path), COUNTS_SCHEMA) for _ in range(2))
    for expected_count, batch_id in enumerate(["first", "second"], 1):
        writer.apply(batch_id, make_df(spark, COUNTS_SCHEMA, [(batch_id, 1)]))
        assert reader.read().count() == expected_count


def test_bucketed_matches_survive_drop_table_and_reject_incompatible_directories(
    spark, tmp_path
):
    first_df, second_df = (
        make_df(spark, "matches", [match(match_id, at_minute(0), [make_pick()])])
        for match_id in ("first", "second")
    )
    store = BucketedMatches(spark, f"{tmp_path}/the team's matches")
    store.append(first_df, 4)
    for table in spark.catalog.listTables(pattern="pickwise_matches_4_*"):
        spark.sql(f"DROP TABLE {table.name}")
    store.append(second_df, 4)
    with pytest.raises(ValueError, match="has 4 buckets"):
        store.append(second_df, 5)
    with pytest.raises(ValueError, match="not a folder of bucketed matches"):
        BucketedMatches(spark, str(tmp_path)).append(first_df, 4)
    assert rows(store.read(), "match_id") == [("first",), ("second",)]
