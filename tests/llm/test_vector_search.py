"""Test the k-means tree and nearest-neighbor search against brute-force results."""

import numpy as np
import pytest

from pickwise.llm import queries, vector_search
from pickwise.llm.kmeans_tree import KMeansTree
from pickwise.llm.vector_search import TreeIndex, select_valid_vectors
from pickwise.sources.scratch import materialize
from tests.llm.corpus import with_conflicting_columns


def make_clustered_vectors(count: int, dimensions: int = 12) -> np.ndarray:
    rng = np.random.default_rng(4)
    centers = 2 * rng.standard_normal((30, dimensions))
    return (
        centers[rng.integers(30, size=count)] + rng.standard_normal((count, dimensions))
    ).astype(np.float32)


def materialize_vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return materialize(
        select_valid_vectors(with_conflicting_columns(df, "vector", "leaf", "score")),
        "vectors",
    )


def brute_force_neighbors(points: np.ndarray, query_ids, k: int = 10) -> list[tuple]:
    results = []
    for query_id in query_ids:
        distances = np.linalg.norm(
            points.astype(float) - points[query_id].astype(float), axis=1
        ).tolist()
        nearest = sorted(
            (distance, vec_id)
            for vec_id, distance in enumerate(distances)
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest[:k], 1)
        ]
    return results


def recall(actual, expected) -> float:
    retrieved, relevant = (
        {(query_id, vec_id, score) for query_id, _, vec_id, score in rows}
        for rows in (actual, expected)
    )
    return len(retrieved & relevant) / len(relevant)


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = make_clustered_vectors(1_000).astype(float)
    tree = KMeansTree.fit(points, branching=4, leaf_points=10)
    leaves = tree.leaves_of(points)
    for point, leaf in zip(points[:20], leaves):
        visit_order = list(tree.best_bins_first(point))
        assert visit_order[0] == leaf
        assert sorted(visit_order) == np.flatnonzero(tree.widths == 0).tolist()


def test_calibrated_recall_holds_for_out_of_sample_queries(spark):
    points = make_clustered_vectors(6_000)
    vectors = materialize_vectors(spark, list(enumerate(points.tolist())))
    index = TreeIndex(vectors, 8, 20, sample_values=24_000)
    query_df = vectors.filter("vec_id % 10 = 0")
    assert index.rows.count() == len(points)
    low_recall, high_recall = (
        index.calibrate(query_df, 10, target_recall) for target_recall in (0.5, 0.95)
    )
    assert (
        low_recall.leaf_visits
        < high_recall.leaf_visits
        < index.rows.select("leaf").distinct().count() / 5
    )
    assert (
        recall(
            index.search(query_df).collect(),
            brute_force_neighbors(points, range(0, 6_000, 10)),
        )
        > 0.92
    )


def test_exhaustive_search_is_exact_with_ties_and_split_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 25)
    points = np.random.default_rng(2).integers(1, 5, (600, 4)).astype(np.float32)
    points[::3] = points[0]
    vectors = materialize_vectors(spark, list(enumerate(points.tolist())))
    neighbors_df = TreeIndex(vectors, 3, 120).search_leaves(
        vectors.filter("vec_id % 10 = 0"), 10, leaf_visits=10**6
    )
    assert sorted(neighbors_df.collect()) == brute_force_neighbors(
        points, range(0, 600, 10)
    )


def test_search_returns_k_neighbors_with_minimal_leaf_visits(spark):
    vectors = materialize_vectors(
        spark, list(enumerate(make_clustered_vectors(200).tolist()))
    )
    neighbors_df = TreeIndex(vectors, 2, 1).search_leaves(vectors, 10, leaf_visits=1)
    assert neighbors_df.groupBy("query_id").count().select(
        "count"
    ).distinct().collect() == [(10,)]


def test_excludes_invalid_vectors(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1.0, 3.0]),
        (1, [2.0, 0.0]),
        (2, [5.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [1.0, 0.0, 0.0],
    ]
    vectors = materialize_vectors(spark, rows + list(enumerate(invalid_vectors, 10)))
    neighbors_df = TreeIndex(vectors).search(vectors.filter("vec_id NOT IN (1, 2)"))
    assert sorted(neighbors_df.collect()) == [(0, 1, 1, 3.0), (0, 2, 2, 4.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_search_is_empty_without_queries_or_neighbors(spark, rows):
    vectors = materialize_vectors(spark, rows)
    assert TreeIndex(vectors).search(vectors.filter("vec_id = 0")).collect() == []


def test_recall_on_shared_embeddings(spark, shared_tables):
    rows = (
        queries.read_table(spark, shared_tables, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    points = np.array([row.embedding for row in rows], np.float32)
    actual = queries.nearest_embeddings(spark, shared_tables).collect()
    assert (
        recall(actual, brute_force_neighbors(points, range(0, len(points), 100))) >= 0.9
    )
