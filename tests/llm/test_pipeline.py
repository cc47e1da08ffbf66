"""Test the corpus pipeline on a synthetic corpus with a planted case for each stage."""

import re
from pathlib import Path

import pytest

import corpus_pipeline
import pickwise.llm
from pickwise.sources.scratch import materialize
from tests.llm.corpus import (
    make_edge_case_rows,
    sort_rows,
    make_documents,
    make_junk,
    make_prose,
    with_conflicting_columns,
    make_words,
)

PASSAGE = " ".join(make_words(500, 60))
CLEAN_ROWS = [
    (doc_id, make_prose(doc_id, 60 + 2 * doc_id, ["north", "south"][doc_id % 2]))
    for doc_id in range(80)
]
JUNK_ROWS = [(doc_id, make_junk(doc_id)) for doc_id in range(100, 130)]
PLANTED_ROWS = [
    (200, None),
    (201, "12 34 56"),
    (202, CLEAN_ROWS[4][1]),
    (203, make_prose(203) + PASSAGE),
    (204, f"{PASSAGE} {make_prose(204)}"),
    (205, PASSAGE),
    CLEAN_ROWS[6],
]


def write_tables(spark, folder, rows) -> str:
    docs = make_documents(spark, rows).selectExpr(
        "*",
        "if(text LIKE '%ó%', 'south', 'north') AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = docs.filter("doc_id < 200").selectExpr(
        "doc_id", "int(doc_id < 100) AS quality"
    )
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_removes_only_its_planted_rows(spark, tmp_path):
    folder = write_tables(spark, tmp_path, CLEAN_ROWS + JUNK_ROWS + PLANTED_ROWS)
    docs, removed_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, folder), name)
        assert filtered_df.dtypes == docs.dtypes
        removed_ids.append(
            sorted(
                row.doc_id
                for row in docs.select("doc_id")
                .exceptAll(filtered_df.select("doc_id"))
                .collect()
            )
        )
        docs = filtered_df
    assert removed_ids == [
        [200, 201],
        [doc_id for doc_id, _ in JUNK_ROWS],
        [6, 202],
        [205],
    ]
    expected = [*CLEAN_ROWS, PLANTED_ROWS[3], (204, f" {make_prose(204)}")]
    assert sort_rows(docs.select("doc_id", "text", "n_chars").collect()) == sort_rows(
        (*row, len(row[1])) for row in expected
    )
    sequences = corpus_pipeline.run(spark, folder).collect()
    assert sort_rows(sequences) == sort_rows(
        corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert all(
        row.length.bit_count() == 1 and len(row.ids) == 4 * row.length
        for row in sequences
    )
    assert {row.doc_id for row in sequences} == {doc_id for doc_id, _ in expected}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    folder = write_tables(spark, tmp_path, make_edge_case_rows())
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.unionByName(
        make_documents(spark, [(70, make_prose(70))]), allowMissingColumns=True
    )
    docs = with_conflicting_columns(
        docs, "score", "statistics", "fingerprint", "doc", "removed_words", "length"
    )
    result = stage(spark, docs, folder)
    rows = result.collect()
    assert 70 in {row.doc_id for row in rows}
    if name != "packing":
        assert result.dtypes == docs.dtypes
        assert {row[5:] for row in rows} == {("clash",) * 6}


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []


def test_cli_partitions_output_by_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main(
        [write_tables(spark, tmp_path, [(1, "one two")]), f"{tmp_path}/out"]
    )
    assert {path.name for path in tmp_path.glob("out/length=*")} == {
        "length=2",
        "length=1",
    }


def test_readme_example_packs_all_counted_tokens(spark, tmp_path, monkeypatch):
    readme = (
        Path(pickwise.llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    )
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    monkeypatch.setattr("pickwise.session.build_session", lambda: spark)
    exec(
        example.replace(
            "DATA", write_tables(spark, tmp_path, CLEAN_ROWS + JUNK_ROWS)
        ).replace("OUT", str(tmp_path)),
        {},
    )
    totals = (
        spark.read.parquet(f"{tmp_path}/count-cache")
        .selectExpr("sum(n_tokens + 1)", "count(*)")
        .first()
    )
    assert totals == (
        spark.read.parquet(f"{tmp_path}/sequences")
        .selectExpr("sum(length)")
        .first()[0],
        len(CLEAN_ROWS),
    )
