"""Test SimHash fingerprints, edges and near-duplicate groups against brute-force results."""

import random
from itertools import combinations

import pytest
import xxhash

from pickwise.llm import simhash
from tests.llm.corpus import (
    make_edge_case_rows,
    sort_rows,
    make_documents,
    make_prose,
    with_conflicting_columns,
    make_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_groups(fingerprints, max_distance: int = 3) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return connected_components(
        fingerprints, [(a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance]
    )


def make_near_duplicates() -> list[tuple]:
    """Return synthetic documents that each differ from the previous one by a single word."""
    words, rows = make_words(7, 1_500), []
    for step in range(40):
        words[step * 30] = f"edit{step}"
        rows.append((200 - step, " ".join(words)))
    return rows


def test_groups_match_brute_force(spark):
    rows = make_edge_case_rows(20_000) + make_near_duplicates()
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = brute_force_groups(fingerprints)
    assert max(map(len, groups.values())) > 5
    expected = []
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in groups[fingerprint] and row[0] is not None
        ]
        expected.append(
            (doc_id, to_signed_int64(fingerprint), min(member_ids, default=None))
        )
    docs = with_conflicting_columns(
        make_documents(spark, rows), "fingerprint", "component_id", "doc"
    )
    assert sort_rows(simhash.find_near_duplicate_groups(docs).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(3, 2_048), (3, 40), (0, 2_048), (6, 100)]
)
def test_spanning_edges_preserve_components_in_skewed_buckets(
    spark, monkeypatch, max_distance, bucket_rows
):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    rng, fingerprints = random.Random(3), set()
    for center, flippable_bits in [
        (0, 64),
        (2**64 - 1, 24),
        *((rng.getrandbits(64), 64) for _ in range(2)),
    ]:
        fingerprints |= {
            center ^ sum(1 << bit for bit in rng.sample(range(flippable_bits), 5))
            for _ in range(150)
        }
    for base in (rng.getrandbits(64) for _ in range(400)):
        fingerprints |= {
            base,
            base
            ^ sum(1 << bit for bit in rng.sample(range(64), max_distance + base % 2)),
        }
    df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in fingerprints], "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in simhash.find_spanning_edges(df, max_distance).collect()
    ]
    assert connected_components(fingerprints, edges) == brute_force_groups(
        fingerprints, max_distance
    )


def test_chain_filter_accepts_all_close_pairs_and_prunes_distant_pair():
    block_masks = simhash.split_ring_mask(-1, 4)
    chains = [
        [(block_masks[start], 0), *simhash.chain_distance_limits(-1, start, 3)]
        for start in range(4)
    ]

    def is_candidate(*bits: int) -> bool:
        difference = sum(1 << bit for bit in bits)
        return any(
            all((difference & mask).bit_count() <= limit for mask, limit in chain)
            for chain in chains
        )

    assert all(is_candidate(*bits) for bits in combinations(range(64), 3))
    assert not is_candidate(16, 17, 48, 49)


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_drop_near_duplicates_keeps_one_row_per_group(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("pickwise.operators.joins.BROADCAST_ROWS", broadcast_rows)
    rows = [
        (5, make_prose(1)),
        (3, make_prose(1).upper()),
        (None, make_prose(1)),
        (7, make_prose(2)),
        (7, make_prose(2)),
        (7, make_prose(3)),
    ]
    rows += [
        (9, None),
        (8, ""),
        (None, make_prose(4)),
        (None, make_prose(4)),
        (1, make_prose(5)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows, variant=list("abcedfghijk")),
        "keeper",
        "place",
        "a.b",
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.variant for row in deduped_df.collect()) == list("bdfhik")


def test_empty_table(spark):
    assert simhash.find_near_duplicate_groups(make_documents(spark, [])).collect() == []
    assert simhash.drop_near_duplicates(make_documents(spark, [])).collect() == []
