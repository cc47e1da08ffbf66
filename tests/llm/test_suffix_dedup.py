"""Test repeated-passage removal against a brute-force count of every sliding window."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest

from pickwise.llm import suffix_dedup
from pickwise.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_documents,
    make_prose,
    with_conflicting_columns,
    make_words,
)


def brute_force_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    words_by_doc = {
        doc_id: list(re.finditer(r"[^ \t-\r]+", text or "")) for doc_id, text in rows
    }
    windows = {
        doc_id: [
            tuple(word[0] for word in words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    seen = set()
    results = []
    for doc_id, text in sorted(rows):
        repeated, removed, spans = set(), set(), []
        for i, window in enumerate(windows[doc_id]):
            repeated.update(range(i, i + window_size) if counts[window] > 1 else ())
            removed.update(range(i, i + window_size) if window in seen else ())
            seen.add(window)
        for is_removed, run in groupby(
            enumerate(words_by_doc[doc_id]), lambda word: word[0] in removed
        ):
            if is_removed:
                run = list(run)
                spans.append((run[0][1].start(), run[-1][1].end()))
        for start, stop in reversed(spans):
            text = text[:start] + text[stop:]
        results.append((doc_id, text, len(repeated), len(removed), spans))
    return results


def run_dedup(docs, window_size: int = 50) -> list[tuple]:
    rows = remove_repeated_passages(docs, window_size).collect()
    return sort_rows(
        (*row[:-1], [tuple(span) for span in row.removed_spans]) for row in rows
    )


@pytest.mark.parametrize("block_suffixes", [10_000, 7])
def test_passage_removal_matches_brute_force(spark, monkeypatch, block_suffixes):
    monkeypatch.setattr(suffix_dedup, "BLOCK_SUFFIXES", block_suffixes)
    rng = random.Random(5)
    passage = make_words(0, 130, "south")
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(1, 80):
        start = rng.randrange(80)
        excerpt = passage[start : start + rng.choice([30, 49, 50, 51, 70])]
        texts.append(
            rng.choice([" ", "\n", "  "]).join(
                make_words(seed, seed % 60) + excerpt + make_words(-seed, seed % 7)
            )
        )
    texts += [
        make_prose(200),
        make_prose(200),
        make_prose(201, 70) * 3,
        "again " * 200,
        "tick tock " * 60,
        make_prose(202, 3_000),
    ]
    rows = list(enumerate(texts))
    expected = brute_force_dedup(rows, 50)
    assert sum(bool(row[3]) for row in expected) > 20
    assert run_dedup(make_documents(spark, rows)) == sort_rows(expected)


@pytest.mark.parametrize(("size", "block_suffixes"), [(1, 100), (6, 10_000), (12, 25)])
def test_dense_repeats_with_small_vocabulary(spark, monkeypatch, size, block_suffixes):
    monkeypatch.setattr(suffix_dedup, "BLOCK_SUFFIXES", block_suffixes)
    rng = random.Random(size)
    rows = [
        (doc_id, " ".join(rng.choices("aé", k=rng.randrange(60))))
        for doc_id in range(-20, 40)
    ]
    assert run_dedup(make_documents(spark, rows), size) == sort_rows(
        brute_force_dedup(rows, size)
    )


def test_removes_passage_at_end_of_long_text(spark):
    passage = " ".join(make_words(1, 50))
    long_text = " ".join(make_words(2, 400_000))
    actual = run_dedup(
        make_documents(spark, [(1, passage), (2, f"{long_text} {passage}")])
    )
    assert actual == [
        (1, passage, 50, 0, []),
        (
            2,
            f"{long_text} ",
            50,
            50,
            [(len(long_text) + 1, len(long_text) + 1 + len(passage))],
        ),
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_SUFFIXES", 5)
    text = " ".join(make_words(1, 80))
    docs = make_documents(
        spark,
        [(4, text)] * 20 + [(None, text), (4, "other")],
        spans=list(range(22, 0, -1)),
    )
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(docs, "doc", "removed_words", "cut")
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "spans",
        "doc",
        "cut",
        *suffix_dedup.ADDED_COLUMNS,
    ]
    actual = deduped_df.select(
        "doc_id", "text", "doc", "repeated_words", "removed_words"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        [
            (4, text, "clash", 80, 0),
            (4, "other", "clash", 0, 0),
            (None, "", "clash", 80, 80),
        ]
    )


def test_texts_are_shuffled_once(spark, tmp_path):
    make_documents(
        spark, [(seed, make_prose(seed % 3)) for seed in range(6)], source=["web"] * 6
    ).write.parquet(f"{tmp_path}/d")
    deduped_df = remove_repeated_passages(spark.read.parquet(f"{tmp_path}/d"))
    deduped_df.collect()
    assert (
        "ReusedExchange" in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_table(spark):
    assert run_dedup(make_documents(spark, [])) == []
