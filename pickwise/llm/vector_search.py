"""Approximate nearest neighbor search by Euclidean distance, using a hierarchical k-means tree.

Every vector is assigned to a leaf. A query traverses the broadcast tree in best-bin-first order and is then routed
to the blocks that contain its leaves. The number of leaves to visit is calibrated by increasing it until a sample
of the queries reaches the target recall.
"""

from collections.abc import Iterable
from dataclasses import astuple, dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    mode,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from pickwise.llm.arrays import (
    Batches,
    broadcast_with_worker_cache,
    ragged_indices,
    find_run_bounds,
    to_list_array,
    to_matrix,
)
from pickwise.llm.kmeans_tree import KMeansTree, squared_distances
from pickwise.sources.scratch import materialize

# Approximate number of vectors and queries that a task compares at a time.
BLOCK_VECTORS = 4_096
BLOCK_QUERIES = 512

_NEIGHBOR_SCHEMA = "query_id long, vec_id long, leaf long, score double"
_CELL_KEY = ["block", "shard", "lane"]


def select_valid_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return `vec_id` and `vector` for the rows that are valid for search.

    Drops null ids and vectors that are null, empty, all zero, or contain a null or non-finite component.
    Rows are deduplicated by id, keeping the smallest vector.
    """
    is_finite = "forall(vector, part -> coalesce(abs(part) < double('inf'), false))"
    return (
        df.select(
            col(id_column).cast("long").alias("vec_id"),
            col(vector_column).alias("vector"),
        )
        .filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, part -> part <> 0)"
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to visit per query, and the recall it achieved on the query sample."""

    leaf_visits: int
    recall: float


class TreeIndex:
    """A k-means tree index over the materialized output of `select_valid_vectors`.

    The tree is fitted on a hash-based sample of at most `sample_values` vector components: 65,536 vectors of 64
    dimensions by default. Vectors and queries whose dimension differs from the most common one are excluded.
    Extra columns are ignored, and an empty index or query set returns no results.
    """

    def __init__(
        self,
        vectors: DataFrame,
        branching: int = 32,
        leaf_points: int = 48,
        sample_values: int = 2**22,
    ) -> None:
        if branching < 2 or leaf_points < 1:
            raise ValueError(
                "A tree needs a branching of at least 2, and leaves of at least 1 point"
            )
        self._spark = vectors.sparkSession
        self._dimensions = (
            vectors.agg(mode(F.size("vector"), deterministic=True)).first()[0] or 1
        )
        vectors = self._of_index_length(vectors)
        sample = _sample_by_hash(vectors, max(sample_values // self._dimensions, 1))
        tree = KMeansTree.fit(
            _to_vector_matrix(sample) if len(sample) else np.zeros((1, 1)),
            branching,
            leaf_points,
        )
        self._tree = get_tree = broadcast_with_worker_cache(
            self._spark, lambda fields: KMeansTree(*fields), astuple(tree)
        )

        def assign_leaves(column: pa.Array) -> pa.Array:
            return pa.array(get_tree().leaves_of(to_matrix(column).astype(np.float64)))

        self.rows = materialize(
            vectors.withColumn("leaf", arrow_udf(assign_leaves, "long")("vector")),
            "tree-index",
        )

    def search(
        self, queries: DataFrame, count: int = 10, recall: float = 0.95
    ) -> DataFrame:
        """Return each query's `count` approximate nearest neighbors as `query_id`, `rank`, `vec_id` and `score`.

        `score` is the exact distance. Queries come from `select_valid_vectors` and never match their own id. Ties
        are broken by the smaller id. A query returns fewer than `count` rows only if the index has no more.
        """
        return self.search_leaves(
            queries, count, self.calibrate(queries, count, recall).leaf_visits
        )

    def calibrate(
        self, queries: DataFrame, count: int, recall: float, sample_size: int = 256
    ) -> Calibration:
        """Find the fewest leaf visits that reach `recall` on a hash-based query sample, relative to brute force."""
        if not 0 < recall <= 1:
            raise ValueError("recall must be above 0 and at most 1")
        sample = _sample_by_hash(self._of_index_length(queries), sample_size)
        ground_truth = self._exact_neighbors(sample, count).toArrow()
        required_visits = []
        for query_id, vector in zip(
            sample["vec_id"].to_pylist(), sample["vector"].to_numpy()
        ):
            leaf_ranks = {
                leaf: rank
                for rank, leaf in enumerate(self._tree().best_bins_first(vector), 1)
            }
            required_visits += [
                leaf_ranks[leaf]
                for leaf in ground_truth.filter(
                    pc.equal(ground_truth["query_id"], query_id)
                )["leaf"].to_numpy()
            ]
        if not required_visits:
            return Calibration(1, 1.0)
        recall_curve = np.cumsum(np.bincount(required_visits)) / len(required_visits)
        leaf_visits = int(np.argmax(recall_curve >= recall))
        return Calibration(leaf_visits, float(recall_curve[leaf_visits]))

    def search_leaves(
        self, queries: DataFrame, count: int, leaf_visits: int
    ) -> DataFrame:
        """Run `search` with an explicit number of leaf visits instead of calibrating it.

        Adjacent leaves are grouped into blocks. To handle skew, a block's vectors are hash-partitioned into shards
        and its queries into lanes, which bounds both sides of every (block, shard, lane) cell.
        """
        # Among duplicate vectors only the smallest ids can rank; keep one extra in case it is the query itself.
        duplicate_rank = row_number().over(
            Window.partitionBy("vector").orderBy("vec_id")
        )
        candidates = materialize(
            self.rows.withColumn("copy", duplicate_rank).filter(
                col("copy") <= count + 1
            ),
            "contenders",
        )
        leaf_sizes = np.zeros(len(self._tree().widths), np.int64)
        for leaf, size in candidates.groupBy("leaf").count().collect():
            leaf_sizes[leaf] = size
        # An oversized leaf gets its own block.
        is_large = leaf_sizes > BLOCK_VECTORS
        block_ids = (np.cumsum(leaf_sizes) - leaf_sizes) // BLOCK_VECTORS + np.cumsum(
            is_large
        )
        visits = materialize(
            self._visits(queries, leaf_sizes, block_ids, count, leaf_visits),
            "leaf-visits",
        )

        # Both broadcast tables are small: at most one row per tree node.
        leaves = self._spark.createDataFrame(
            pa.table(
                {"leaf": range(len(leaf_sizes)), "block": block_ids, "size": leaf_sizes}
            )
        )
        shard_counts = leaves.groupBy("block").agg(
            ceil(F.sum("size") / (2 * BLOCK_VECTORS)).alias("shards")
        )
        lane_counts = visits.groupBy("block").agg(
            ceil(F.count("*") / BLOCK_QUERIES).alias("lanes")
        )
        partition_counts = broadcast(shard_counts.join(lane_counts, "block"))
        candidates = candidates.join(broadcast(leaves), "leaf").join(
            partition_counts, "block"
        )
        candidates = candidates.selectExpr(
            "block",
            _hash_partition_sql("shard"),
            _replicate_sql("lane"),
            "vec_id",
            "vector",
            "leaf",
        )
        visits = visits.join(partition_counts, "block")
        visits = visits.selectExpr(
            "block",
            _replicate_sql("shard"),
            _hash_partition_sql("lane"),
            "vec_id",
            "vector",
            "leaves",
        )
        neighbors = (
            visits.groupBy(*_CELL_KEY)
            .cogroup(candidates.groupBy(*_CELL_KEY))
            .applyInArrow(
                lambda left, right: _find_nearest_neighbors(
                    left, right, _group_rows_by_leaf(left, right), count
                ),
                _NEIGHBOR_SCHEMA,
            )
        )
        return _top_k_per_query(neighbors, count).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _of_index_length(self, vectors: DataFrame) -> DataFrame:
        return vectors.select("vec_id", "vector").filter(
            F.size("vector") == self._dimensions
        )

    def _exact_neighbors(self, sample: pa.Table, count: int) -> DataFrame:
        def brute_force_search(batches: Batches) -> Batches:
            for batch in batches:
                for start in range(0, len(batch), BLOCK_VECTORS):
                    candidates = batch.slice(start, BLOCK_VECTORS)
                    all_pairs = [(np.arange(len(sample)), np.arange(len(candidates)))]
                    yield from _find_nearest_neighbors(
                        sample, candidates, all_pairs, count
                    ).to_batches()

        return _top_k_per_query(
            self.rows.mapInArrow(brute_force_search, _NEIGHBOR_SCHEMA), count
        )

    def _visits(
        self,
        queries: DataFrame,
        leaf_sizes: np.ndarray,
        block_ids: np.ndarray,
        count: int,
        leaf_visits: int,
    ) -> DataFrame:
        """Return one row per query and block, listing the `leaves` to visit in that block."""
        get_tree = self._tree

        def select_leaves(vector: np.ndarray) -> np.ndarray:
            ranked_leaves = get_tree().best_bins_first(vector)
            leaves = list(islice(ranked_leaves, leaf_visits))
            shortfall = count + 1 - leaf_sizes[leaves].sum()
            while shortfall > 0 and (leaf := next(ranked_leaves, None)) is not None:
                leaves.append(leaf)
                shortfall -= leaf_sizes[leaf]
            return np.array(
                sorted(leaf for leaf in leaves if leaf_sizes[leaf]), np.int64
            )

        def route_queries(batches: Batches) -> Batches:
            for batch in batches:
                for row_idx, vector in enumerate(_to_vector_matrix(batch)):
                    leaves = select_leaves(vector)
                    starts, stops = find_run_bounds(block_ids[leaves])
                    query = batch.take(np.full(len(starts), row_idx))
                    query = query.append_column(
                        "block", pa.array(block_ids[leaves[starts]])
                    )
                    yield query.append_column(
                        "leaves", to_list_array(leaves, stops - starts)
                    )

        queries = self._of_index_length(queries)
        return queries.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, block long, leaves array<long>"
        )


def _hash_partition_sql(column: str) -> str:
    return f"pmod(xxhash64(vec_id), {column}s) AS {column}"


def _replicate_sql(column: str) -> str:
    return f"explode(sequence(0L, {column}s - 1)) AS {column}"


def _sample_by_hash(vectors: DataFrame, size: int) -> pa.Table:
    """Return up to `size` rows with the lowest id hashes. Prefiltering keeps each task from emitting `size` rows."""
    normalized_hash = shiftrightunsigned(xxhash64("vec_id"), 11) / 2**53
    prefiltered = vectors.filter(
        normalized_hash < (2 * size + 100) / max(vectors.count(), 1)
    )
    return prefiltered.orderBy(normalized_hash).limit(size).toArrow()


def _top_k_per_query(neighbors: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return neighbors.withColumn("rank", rank).filter(col("rank") <= count)


def _to_vector_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return to_matrix(rows["vector"]).astype(np.float64)


def _group_rows_by_leaf(
    queries: pa.Table, candidates: pa.Table
) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Return the query and candidate row indices for each visited leaf in a cell."""

    def group_by_leaf(leaves: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
        order = np.argsort(leaves)
        return {
            leaves[order[start]]: rows[order[start:stop]]
            for start, stop in zip(*find_run_bounds(leaves[order]))
        }

    leaf_lists = queries["leaves"].combine_chunks()
    query_rows = group_by_leaf(
        leaf_lists.flatten().to_numpy(),
        ragged_indices(leaf_lists.value_lengths().to_numpy())[0],
    )
    candidate_rows = group_by_leaf(
        candidates["leaf"].to_numpy(), np.arange(len(candidates))
    )
    return [
        (query_rows[leaf], candidate_rows[leaf])
        for leaf in query_rows.keys() & candidate_rows.keys()
    ]


def _find_nearest_neighbors(
    queries: pa.Table,
    candidates: pa.Table | pa.RecordBatch,
    row_groups: Iterable[tuple[np.ndarray, ...]],
    count: int,
) -> pa.Table:
    """Return each query's `count` nearest candidates within its `row_groups`, with exact distances."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    leaves = candidates["leaf"].to_numpy()
    query_idx = np.zeros(0, int)
    vec_idx = np.zeros(0, int)
    scores = np.zeros(0)
    if len(queries) and len(candidates):
        query_vectors = _to_vector_matrix(queries)
        vectors = _to_vector_matrix(candidates)
        sq_dists = np.full((len(query_vectors), len(vectors)), np.inf)
        for query_rows, candidate_rows in row_groups:
            sq_dists[np.ix_(query_rows, candidate_rows)] = squared_distances(
                query_vectors[query_rows], vectors[candidate_rows]
            )
        sq_dists[query_ids[:, None] == vec_ids] = np.inf
        # Also compute exact distances for candidates that rounding error may have pushed out of the top k.
        kth_sq_dist = np.partition(sq_dists, min(count, len(vec_ids)) - 1, axis=1)[
            :, min(count, len(vec_ids)) - 1
        ]
        threshold = kth_sq_dist + 1e-12 * (
            (query_vectors**2).sum(axis=1) + np.abs(kth_sq_dist)
        )
        query_idx, vec_idx = np.nonzero(
            (sq_dists <= threshold[:, None]) & (sq_dists < np.inf)
        )
        rows_per_query = np.split(
            vec_idx, np.searchsorted(query_idx, range(1, len(query_vectors)))
        )
        scores = np.concatenate(
            [
                np.linalg.norm(vectors[rows] - query, axis=1)
                for rows, query in zip(rows_per_query, query_vectors)
            ]
        )
        top_k = np.lexsort((vec_ids[vec_idx], scores, query_idx))[
            ragged_indices(np.bincount(query_idx))[1] < count
        ]
        query_idx = query_idx[top_k]
        vec_idx = vec_idx[top_k]
        scores = scores[top_k]
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": vec_ids[vec_idx],
            "leaf": leaves[vec_idx],
            "score": scores,
        }
    )
