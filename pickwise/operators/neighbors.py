"""Approximate nearest neighbor search over players, using the sorted neighborhood method.

Players are sorted by several randomized, locality-sensitive keys, and each is compared with the rows in a
sliding window. The cost is linear in the number of players even when thousands are identical, which hash
bucketing cannot guarantee. Reported distances are exact; only the search is approximate.
"""

import random
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from pickwise.operators.ordered import split_into_overlapping_blocks, with_position
from pickwise.operators.relational import top_n_per_group
from pickwise.rules import FEATURES
from pickwise.sources.scratch import materialize

_GRID_STEPS_PER_UNIT = 1_024
_KEY_WORD_BITS = 15
_MINHASH_LENGTH = 6

Metric = Callable[[np.ndarray, np.ndarray], np.ndarray]


def find_similar_players(
    profiles: DataFrame,
    k: int = 5,
    num_orderings: int = 4,
    window_radius: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Find `k` approximate nearest neighbors by mean features for each player with a complete profile."""
    points = profiles.dropna(subset=FEATURES).select(
        "player_id", array(*FEATURES).alias("item")
    )
    rng = random.Random(seed)
    sort_keys = [
        _z_order_key([rng.getrandbits(28) for _ in FEATURES])
        for _ in range(num_orderings)
    ]
    return _find_nearest_neighbors(
        points, sort_keys, np.stack, _euclidean_distance, k, window_radius
    )


def find_similar_pools(
    pools: DataFrame,
    min_pool_size: int = 5,
    num_orderings: int = 5,
    window_radius: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate nearest neighbor by Jaccard similarity for each pool of at least `min_pool_size`."""
    pools = materialize(
        pools.where(f"size(pool) >= {min_pool_size}").select("player_id", "pool"),
        "pools",
    )
    # Search on hashes, which are cheaper to shuffle than names. The reported overlap is computed from the names.
    hashed = pools.selectExpr(
        "player_id", "transform(pool, champion -> hash(champion)) AS item"
    )
    sort_keys = [_minhash_key(seed, ordering) for ordering in range(num_orderings)]
    neighbors = _find_nearest_neighbors(
        hashed, sort_keys, _encode_bitsets, _jaccard_distance, 1, window_radius
    )
    return (
        neighbors.selectExpr("player_id", "neighbor_id AS twin_id")
        .join(pools, "player_id")
        .join(pools.toDF("twin_id", "twin_pool"), "twin_id")
        .selectExpr(
            "*",
            "size(pool) AS pool_size",
            "size(array_intersect(pool, twin_pool)) AS shared",
        )
        .where("shared > 0")
        .withColumn("overlap", expr("shared / (pool_size + size(twin_pool) - shared)"))
        .select("player_id", "pool_size", "twin_id", "shared", "overlap")
    )


def _z_order_key(shifts: list[int]) -> str:
    """Return SQL for the two-word index of the four-dimensional point `item` on a shifted Z-order curve."""
    cells = [
        f"(floor(item[{axis}] * {_GRID_STEPS_PER_UNIT}) + {shift})"
        for axis, shift in enumerate(shifts)
    ]

    def interleave_bits(low_bit: int) -> str:
        # Parsing binary digits as hexadecimal spreads the bits to every fourth position.
        bits = [
            f"bin(shiftright({cell}, {low_bit}) & {2**_KEY_WORD_BITS - 1})"
            for cell in cells
        ]
        spread_bits = [f"bigint(conv({digits}, 16, 10))" for digits in bits]
        return " | ".join(
            f"shiftleft({value}, {axis})" for axis, value in enumerate(spread_bits)
        )

    return f"array({interleave_bits(_KEY_WORD_BITS)}, {interleave_bits(0)})"


def _minhash_key(seed: int, ordering: int) -> str:
    """Return SQL for a MinHash signature of the set `item`. Similar sets tend to share a long prefix."""
    min_hash = (
        f"array_min(transform(item, member -> hash({seed}, {ordering}, part, member)))"
    )
    return f"transform(sequence(1, {_MINHASH_LENGTH}), part -> {min_hash})"


def _find_nearest_neighbors(
    items: DataFrame,
    sort_keys: list[str],
    encode: Callable[[np.ndarray], np.ndarray],
    metric: Metric,
    k: int,
    window_radius: int,
) -> DataFrame:
    """Return each player's `k` nearest neighbors among those within `window_radius` rows under any sort key."""
    window_radius = max(window_radius, k)

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        ids = block["player_id"].to_numpy()
        rows, neighbors, distances = _find_nearest_in_window(
            encode(block["item"].to_numpy()), metric, k, window_radius
        )
        return pd.DataFrame(
            {
                "player_id": ids[rows],
                "neighbor_id": ids[neighbors],
                "distance": distances,
            }
        )

    materialized = materialize(
        items.selectExpr("*", f"array({', '.join(sort_keys)}) AS sort_keys"),
        "sort-keys",
    )
    keyed = materialized.selectExpr(
        *items.columns, "posexplode_outer(sort_keys) AS (ordering, sort_key)"
    )
    positioned = with_position(keyed, ["ordering", "sort_key", "player_id"]).drop(
        "sort_key"
    )
    candidates = (
        split_into_overlapping_blocks(positioned, window_radius)
        .groupBy("ordering", "block")
        .applyInPandas(
            search_block, "player_id string, neighbor_id string, distance double"
        )
        .repartition("player_id")
        .distinct()
    )
    nearest = top_n_per_group(candidates, ["player_id"], ["distance", "neighbor_id"], k)
    return nearest.select("player_id", "rank", "neighbor_id", "distance")


def _find_nearest_in_window(
    vectors: np.ndarray, metric: Metric, k: int, window_radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, neighbor indices and distances for each row's `k` nearest within `window_radius` rows."""
    # Column c holds the distance to the row at offset c - window_radius.
    distances = np.full((len(vectors), 2 * window_radius + 1), np.inf)
    for offset in range(1, min(window_radius + 1, len(vectors))):
        pair_distances = metric(vectors[:-offset], vectors[offset:])
        distances[:-offset, window_radius + offset] = distances[
            offset:, window_radius - offset
        ] = pair_distances
    rows = np.repeat(np.arange(len(vectors)), k)
    columns = np.argpartition(distances, k - 1, axis=1)[:, :k].ravel()
    is_valid = np.isfinite(distances[rows, columns])
    rows, columns = rows[is_valid], columns[is_valid]
    return rows, rows + columns - window_radius, distances[rows, columns]


def _euclidean_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(np.square(left - right).T))


def _encode_bitsets(sets: np.ndarray) -> np.ndarray:
    codes, uniques = pd.factorize(np.concatenate(sets))
    membership = np.zeros((len(sets), 64 * (len(uniques) // 64 + 1)), dtype=bool)
    membership[
        np.repeat(np.arange(len(sets)), [len(members) for members in sets]), codes
    ] = True
    return np.packbits(membership, axis=1).view(np.uint64)


def _jaccard_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return 1 - np.bitwise_count(left & right).sum(axis=1) / np.bitwise_count(
        left | right
    ).sum(axis=1)
