"""SimHash near-duplicate detection, with candidates pruned by the pigeonring principle (Qin and Xiao, 2018).

The fingerprint bits are arranged as a ring of m = d + 1 segments. If two fingerprints are within Hamming
distance d, some segment starts a chain whose first l segments differ in at most l * d / m bits, for every l.
The first segment must therefore match exactly and serves as the bucket key, while the longer chains prune
candidate pairs within the bucket.

Oversized buckets are split recursively, using the bits that still vary within the bucket as a smaller ring.
This bounds the bucket size in every task without missing any near-duplicate pair.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct

from pickwise.llm.arrays import Batches, map_texts, mix64, find_run_bounds
from pickwise.llm.documents import (
    DOC_KEY,
    with_doc_key,
    deduplicate_by_key,
    original_columns,
)
from pickwise.llm.words import to_utf8_bytes
from pickwise.operators.graphs import connected_components
from pickwise.operators.joins import join_lookup
from pickwise.operators.relational import exprs
from pickwise.sources.scratch import materialize

HASH_SEED = 42
# Buckets with more distinct fingerprints than this are split.
BUCKET_ROWS = 2_048

_ALL_BITS = -1
_BUCKETED_SCHEMA = "fingerprint long, ring long, start long, bucket long"
_BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a full text: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count once per occurrence.
    A text shorter than `shingle_words` forms a single shingle. Null, empty and blank texts have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return map_texts(
        coalesce(text, lit("")),
        partial(_fingerprints, shingle_words=shingle_words),
        "long",
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest id in the connected component) per row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, so texts without words form
    one group. Duplicate rows and null ids are preserved, and a group with only null ids has a null `component_id`.
    Other columns are ignored, and an empty input returns no rows.
    """
    members = _assign_groups(docs.select("doc_id", "text"), shingle_words, max_distance)
    return members.selectExpr(
        "doc_id", "fingerprint", "coalesce(keeper.doc_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group, preserving all columns regardless of name.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash, then by the other columns.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance).filter(
        "keeper IS NOT NULL"
    )
    is_canonical = expr("doc = keeper.doc AND variant = keeper.variant").alias("stays")
    duplicate_keys = (
        grouped.groupBy(*DOC_KEY, is_canonical)
        .count()
        .filter("NOT stays OR count > 1")
        .drop("count")
    )
    duplicate_keys = materialize(duplicate_keys, "near-duplicates")
    keyed_docs = with_doc_key(docs)
    repeated_canonical_keys = duplicate_keys.filter("stays")
    deduplicated = join_lookup(keyed_docs, duplicate_keys, DOC_KEY, "left_anti")
    if not repeated_canonical_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            deduplicate_by_key(
                join_lookup(keyed_docs, repeated_canonical_keys, DOC_KEY, "left_semi")
            )
        )
    return deduplicated.select(*original_columns(docs))


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges `a`, `b` that span each near-duplicate group in a materialized table of distinct `fingerprint`s."""
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    # A ring with fewer bits than segments cannot be split, but its bucket also cannot exceed this size.
    max_bucket_size = max(BUCKET_ROWS, 2**max_distance)
    pending = fingerprints.selectExpr("fingerprint", f"{_ALL_BITS}L AS ring")
    bounded_dfs = []
    while True:
        pending = pending.mapInArrow(
            partial(_assign_buckets, max_distance=max_distance), _BUCKETED_SCHEMA
        )
        bucket_stats = pending.groupBy("bucket").agg(
            *exprs(
                "count(*) AS size", "bit_or(fingerprint) ^ bit_and(fingerprint) AS rest"
            )
        )
        oversized_buckets = materialize(
            bucket_stats.filter(f"size > {max_bucket_size}").drop("size"),
            "crowded-buckets",
        )
        if oversized_buckets.isEmpty():
            break
        flagged = join_lookup(pending, oversized_buckets, ["bucket"], "left")
        bounded_dfs.append(flagged.filter("rest IS NULL").drop("rest"))
        pending = flagged.filter("rest IS NOT NULL").selectExpr(
            "fingerprint", "rest AS ring"
        )
        pending = materialize(pending.distinct(), "crowds")
    return (
        reduce(DataFrame.unionByName, bounded_dfs, pending)
        .repartition("bucket")
        .sortWithinPartitions("ring", "start", "bucket")
        .mapInArrow(
            partial(_find_bucket_edges, max_distance=max_distance), "a long, b long"
        )
    )


def split_ring_mask(ring_mask: int, count: int) -> list[int]:
    """Split the set bits of `ring_mask` into `count` consecutive masks of nearly equal size, as signed longs."""
    bits = [
        -(1 << bit) if bit == 63 else 1 << bit
        for bit in range(64)
        if ring_mask >> bit & 1
    ]
    return [
        sum(bits[low:high])
        for low, high in pairwise(len(bits) * i // count for i in range(count + 1))
    ]


def chain_distance_limits(
    ring_mask: int, start: int, max_distance: int
) -> list[tuple[int, int]]:
    """Return (mask, distance limit) per chain from segment `start`, except the one-segment chain and full ring."""
    num_segments = max_distance + 1
    segments = (split_ring_mask(ring_mask, num_segments) * 2)[start:]
    return [
        (sum(segments[:length]), length * max_distance // num_segments)
        for length in range(2, num_segments)
    ]


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes = [
        _shingle_hashes(text.lower().split(), shingle_words)
        for text in to_utf8_bytes(texts)
    ]
    shingle_counts = np.array([len(text_hashes) for text_hashes in hashes])
    # Counting byte values takes 8 passes over the hashes, whereas counting bits would take 64.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8").ravel())


def _shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(min(size, len(words))))),
    )
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key, fingerprint and `keeper`: the key of its group's canonical row, or null for singletons."""
    doc_fingerprints = with_doc_key(docs).select(
        *DOC_KEY, "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    doc_fingerprints = materialize(doc_fingerprints, "fingerprints")
    distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min(struct(*DOC_KEY, "doc_id")).alias("first"), F.count("*").alias("copies")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "fingerprint-classes")
    edges = materialize(
        find_spanning_edges(distinct_fingerprints, max_distance), "fingerprint-links"
    )
    components = (
        distinct_fingerprints.join(
            connected_components(edges).toDF("fingerprint", "component"),
            "fingerprint",
            "left",
        )
        .filter("component IS NOT NULL OR copies > 1")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    components = materialize(components, "fingerprint-groups")
    canonical_keys = components.groupBy("component").agg(F.min("first").alias("keeper"))
    groups = join_lookup(components, canonical_keys, ["component"]).select(
        "fingerprint", "keeper"
    )
    return join_lookup(
        doc_fingerprints, materialize(groups, "keepers"), ["fingerprint"], "left"
    )


def _assign_buckets(batches: Batches, max_distance: int) -> Batches:
    """Emit one row per fingerprint and ring segment. `bucket` hashes that segment and all bits outside the ring."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        rings, ring_idx = np.unique(batch["ring"].to_numpy(), return_inverse=True)
        segments = np.array(
            [split_ring_mask(ring, max_distance + 1) for ring in rings.tolist()],
            np.int64,
        )
        for start, segment in enumerate(segments.T):
            ring, key_mask = rings[ring_idx].view(np.uint64), (~rings | segment)[
                ring_idx
            ].view(np.uint64)
            buckets = mix64(
                mix64(mix64(ring) + key_mask + start) + (fingerprints & key_mask)
            ).view(np.int64)
            batch_with_start = batch.append_column(
                "start", pa.repeat(start, len(batch))
            )
            yield batch_with_start.append_column("bucket", pa.array(buckets))


def _iter_complete_buckets(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch sorted (ring, start, bucket, fingerprint) rows into matrices that contain only complete buckets."""
    carryover = np.zeros((0, 4), np.int64)
    for batch in batches:
        columns = [
            batch[name].to_numpy()
            for name in ("ring", "start", "bucket", "fingerprint")
        ]
        rows = np.vstack([carryover, np.column_stack(columns)])
        complete, carryover = np.split(rows, [find_run_bounds(rows[:, 2])[0][-1]])
        yield complete
    yield carryover


def _find_bucket_edges(batches: Batches, max_distance: int) -> Batches:
    for rows in _iter_complete_buckets(batches):
        for chain_rows in np.split(
            rows, np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        ):
            if len(chain_rows) > 1:
                distance_limits = chain_distance_limits(
                    int(chain_rows[0, 0]), int(chain_rows[0, 1]), max_distance
                )
                fingerprints = chain_rows[:, 3]
                roots = fingerprints[
                    _find_component_roots(
                        chain_rows[:, 2],
                        fingerprints,
                        [*distance_limits, (_ALL_BITS, max_distance)],
                    )
                ]
                yield pa.record_batch(
                    {
                        "a": roots[roots != fingerprints],
                        "b": fingerprints[roots != fingerprints],
                    }
                )


def _find_component_roots(
    buckets: np.ndarray,
    fingerprints: np.ndarray,
    distance_limits: list[tuple[int, int]],
) -> np.ndarray:
    """For each row, return the lowest row index in its bucket reachable via pairs within all `distance_limits`."""
    starts, stops = find_run_bounds(buckets)
    roots = np.arange(len(fingerprints))
    remaining_in_bucket = np.repeat(stops, stops - starts) - roots - 1
    active = roots.copy()
    for offset in range(1, remaining_in_bucket.max() + 1):
        candidates = active = active[remaining_in_bucket[active] >= offset]
        diff_bits = fingerprints[candidates] ^ fingerprints[candidates + offset]
        for mask, limit in distance_limits:
            within_limit = np.bitwise_count((diff_bits & mask).view(np.uint64)) <= limit
            candidates = candidates[within_limit]
            diff_bits = diff_bits[within_limit]
        roots = _union_roots(roots, candidates, candidates + offset)
    return roots


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
