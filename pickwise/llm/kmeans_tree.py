"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009).

The tree stores only cluster centers. It is fitted on a bounded sample and sent to the `vector_search` tasks.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from pickwise.llm.arrays import find_run_bounds

_LLOYD_PASSES = 12


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with a matrix product. Fast, but subject to rounding error."""
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


@dataclass(frozen=True)
class KMeansTree:
    """Array-backed tree rooted at node 0. Node `n` has `widths[n]` children (0 for a leaf) starting at `first_child[n]`."""

    centers: np.ndarray
    first_child: np.ndarray
    widths: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, branching: int, leaf_points: int, seed: int = 0
    ) -> Self:
        """Split `points` with k-means until each leaf has at most `leaf_points` points or only identical ones."""
        rng = np.random.default_rng(seed)
        centers = [points.mean(axis=0)]
        node_members = [np.arange(len(points))]
        first_child = []
        widths = []
        # Children are appended during iteration, so nodes are visited in breadth-first order.
        for indices in node_members:
            num_clusters = min(branching, -(-len(indices) // leaf_points))
            centroids, assignments = (
                _fit_kmeans(points[indices], num_clusters, rng)
                if num_clusters > 1
                else ([], None)
            )
            first_child.append(len(centers))
            widths.append(len(centroids) if len(centroids) > 1 else 0)
            centers.extend(centroids[: widths[-1]])
            node_members.extend(
                [indices[assignments == child] for child in range(widths[-1])]
            )
        return cls(np.array(centers), np.array(first_child), np.array(widths))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        nodes = np.zeros(len(vectors), np.int64)
        while len(active := np.flatnonzero(self.widths[nodes])):
            active = active[np.argsort(nodes[active])]
            for rows in np.split(active, find_run_bounds(nodes[active])[0][1:]):
                children = self._children(nodes[rows[0]])
                nodes[rows] = children[0] + squared_distances(
                    vectors[rows], self.centers[children]
                ).argmin(axis=1)
        return nodes

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the nearest child down to a leaf and pushes its siblings onto a priority queue keyed
        by distance. The next descent starts from the nearest queued branch.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while self.widths[node]:
                children = self._children(node)
                distances = (
                    (self.centers[children.start : children.stop] - query) ** 2
                ).sum(axis=1)
                (_, node), *siblings = sorted(zip(distances.tolist(), children))
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield node

    def _children(self, node: int) -> range:
        return range(self.first_child[node], self.first_child[node] + self.widths[node])


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `num_clusters` centroids, seeded by k-means++, and each point's cluster. Empty clusters are dropped."""
    centroids = [points[rng.integers(len(points))]]
    min_sq_dists = ((points - centroids[0]) ** 2).sum(axis=1)
    while len(centroids) < num_clusters and 0 < min_sq_dists.sum() < np.inf:
        centroids.append(
            points[rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())]
        )
        min_sq_dists = np.minimum(
            min_sq_dists, ((points - centroids[-1]) ** 2).sum(axis=1)
        )
    for _ in range(_LLOYD_PASSES):
        nonempty, assignments = np.unique(
            squared_distances(points, np.array(centroids)).argmin(axis=1),
            return_inverse=True,
        )
        centroids = [
            points[assignments == cluster].mean(axis=0)
            for cluster in range(len(nonempty))
        ]
    return np.array(centroids), assignments
