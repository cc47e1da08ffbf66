"""Test one-permutation MinHash estimates against exact Jaccard similarities."""

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from pickwise.llm.minhash import MinHash, fingerprint_to_hex
from pickwise.llm.words import WordIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_documents,
    with_conflicting_columns,
    make_words,
)


def jaccard(text_a: str, text_b: str) -> float:
    left, right = (
        {*zip(*(text.lower().split()[offset:] for offset in range(5)))}
        for text in (text_a, text_b)
    )
    return len(left & right) / len(left | right)


def estimate_similarities(spark, pairs, minhash: MinHash = MinHash()) -> np.ndarray:
    similarity = minhash.likeness(
        minhash.fingerprint("one"), minhash.fingerprint("other")
    )
    return np.array(
        spark.createDataFrame(pairs, "one string, other string")
        .select(similarity)
        .collect()
    ).ravel()


@pytest.mark.parametrize("bits", [1, 4, 16])
@pytest.mark.parametrize("length", [24, 2_000])
def test_estimates_are_unbiased_with_and_without_empty_bins(spark, bits, length):
    pairs = []
    for seed in range(150 if length > 100 else 1_000):
        words = make_words(seed, length)
        prefix_length = length * (6 + seed % 4) // 10
        pairs.append(
            (
                " ".join(words),
                " ".join(
                    words[:prefix_length]
                    + make_words(-1 - seed, length - prefix_length)
                ),
            )
        )
    errors = estimate_similarities(spark, pairs, MinHash(bits=bits)) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.012
    assert errors.std() < (0.06 if bits == 1 else 0.04)


def test_unrelated_short_texts_have_low_similarity(spark):
    pairs = [(f"word{seed}", f"other{seed}") for seed in range(200)] + [
        ("", "word"),
        (None, "word"),
    ]
    assert estimate_similarities(spark, pairs).max() < 0.1


def test_similarity_ignores_case_and_whitespace(spark):
    pairs = [(text, text) for text in EDGE_CASE_TEXTS] + [
        ("A b C d É f", " a  B c\nd é F "),
        (None, ""),
        ("", " \n"),
    ]
    assert set(estimate_similarities(spark, pairs)) == {1.0}


def test_fingerprint_depends_only_on_text(spark):
    rows = make_edge_case_rows(300_000)

    def collect_fingerprints(num_partitions: int) -> dict:
        docs = with_conflicting_columns(
            make_documents(spark, rows, num_partitions), "fingerprint"
        )
        return dict(
            docs.select(
                xxhash64("text"), fingerprint_to_hex(MinHash().fingerprint("text"))
            ).collect()
        )

    fingerprints = collect_fingerprints(1)
    assert fingerprints == collect_fingerprints(16)
    assert {len(hex_string) for hex_string in fingerprints.values()} == {256}
    assert len(set(fingerprints.values())) == len(fingerprints) - 2


def test_distinct_words_have_distinct_hashes():
    words = [
        b"a" * length + suffix
        for length in range(20)
        for suffix in (b"b", b"b\x00", b"\x00b", b"\xff")
    ]
    hashes = (
        WordIndex([b" ".join(words), b"", b"\n".join(reversed(words))])
        .hashes()
        .tolist()
    )
    assert len(set(hashes)) == len(words)
    assert hashes == hashes[::-1]


def test_empty_table_and_invalid_bits(spark):
    assert (
        make_documents(spark, []).select(MinHash().fingerprint("text")).collect() == []
    )
    with pytest.raises(ValueError, match="bits"):
        MinHash(bits=3)
