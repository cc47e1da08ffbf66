"""Cluster player profiles into play styles with k-means.

Several k-means++ restarts run together on the full dataset, sharing one aggregation per iteration.
"""

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, avg, expr, log1p, min_by, try_divide

from pickwise.functions.numbers import hash_to_unit_interval
from pickwise.operators.relational import exprs
from pickwise.rules import FEATURES
from pickwise.sources import files

STYLE_COUNT = 6

_CENTERS_SCHEMA = "cluster int, " + ", ".join(
    f"center_{name} double" for name in FEATURES
)
_NUM_RESTARTS = 12
_MAX_ITERATIONS = 300


def fit_centers(
    points: DataFrame, num_clusters: int = STYLE_COUNT, tolerance: float = 0.025
) -> np.ndarray:
    """Fit up to `num_clusters` centers, one per row, each within `tolerance` of its non-empty cluster's mean.

    Each restart seeds its empty clusters with points sampled in proportion to their squared distance to the
    nearest center, then updates the centers until they converge. The restart with the lowest cost is returned.
    `points` must have non-null features and should be materialized, since every iteration scans it.
    """
    if points.isEmpty():
        return np.zeros((0, len(FEATURES)))
    seeds = _summarize_clusters(
        points,
        dict.fromkeys(range(_NUM_RESTARTS), np.zeros((1, len(FEATURES)))),
        odds="1",
    )
    # Ties between identical centers go to the first one, so the other clusters start out empty.
    active = {
        restart: np.array([stats[0].drawn] * num_clusters)
        for restart, stats in seeds.items()
    }
    converged = []
    for _ in range(_MAX_ITERATIONS):
        for restart, clusters in _summarize_clusters(
            points, active, odds="square"
        ).items():
            centers = active[restart]
            non_empty = [cluster.cluster for cluster in clusters]
            cost = sum(cluster.cost for cluster in clusters)
            means = [cluster.mean for cluster in clusters]
            if len(non_empty) < num_clusters and cost > 0:
                sampled = min(
                    (cluster for cluster in clusters if cluster.cost),
                    key=lambda cluster: cluster.ticket,
                )
                centers[min(set(range(num_clusters)) - set(non_empty))] = sampled.drawn
            elif np.linalg.norm(centers[non_empty] - means, axis=1).max() > tolerance:
                centers[non_empty] = means
            else:
                converged.append((cost, restart, active.pop(restart)[non_empty]))
        if not active:
            return min(converged)[-1]
    raise ArithmeticError("Play styles did not converge")


def assign_styles(points: DataFrame, centers: np.ndarray) -> DataFrame:
    """Add each point's nearest `cluster`, its `center_<feature>` coordinates and the `distance` to it."""
    if len(centers) == 0:
        return assign_styles(points.limit(0), np.zeros((1, len(FEATURES))))
    return _with_nearest_center(
        points.selectExpr("*", f"{_centers_array_sql(centers)} AS centers"),
        len(centers),
    ).selectExpr(
        *points.columns,
        "cluster",
        *[
            f"centers[cluster * {len(FEATURES)} + {axis}] AS center_{name}"
            for axis, name in enumerate(FEATURES)
        ],
        "sqrt(square) AS distance",
    )


def save_centers(spark: SparkSession, centers: np.ndarray, path: str) -> None:
    """Write the centers to `path`, one row per cluster."""
    rows = [(cluster, *center) for cluster, center in enumerate(centers.tolist())]
    files.write_rows(spark, rows, _CENTERS_SCHEMA, path)


def load_centers(spark: SparkSession, path: str) -> np.ndarray:
    """Read the centers from `path`, ordered by cluster."""
    rows = sorted(spark.read.schema(_CENTERS_SCHEMA).parquet(path).collect())
    return np.array([row[1:] for row in rows]).reshape(-1, len(FEATURES))


def _summarize_clusters(
    points: DataFrame, restart_centers: dict[int, np.ndarray], odds: str
) -> dict[int, list[Row]]:
    """Return the `mean`, `cost` and a sampled point (`drawn`) of each non-empty `cluster`, per restart.

    `odds` is the SQL expression for the sampling weight. The sample with the lowest sampling key (`ticket`)
    across a restart's clusters is a weighted sample of all points.
    """
    map_entries = ", ".join(
        f"{restart}, {_centers_array_sql(centers)}"
        for restart, centers in restart_centers.items()
    )
    exploded = points.selectExpr(
        "*", f"explode(map({map_entries})) AS (start, centers)"
    )
    sampling_key = try_divide(
        -log1p(-hash_to_unit_interval(*exploded.columns)), expr(odds)
    )
    clusters = (
        _with_nearest_center(exploded, max(map(len, restart_centers.values())))
        .withColumn("ticket", sampling_key)
        .groupBy("start", "cluster")
        .agg(
            array(*map(avg, FEATURES)).alias("mean"),
            array(*[min_by(name, "ticket") for name in FEATURES]).alias("drawn"),
            *exprs("sum(square) AS cost", "min(ticket) AS ticket"),
        )
        .collect()
    )
    return {
        restart: sorted(cluster for cluster in clusters if cluster.start == restart)
        for restart in restart_centers
    }


def _centers_array_sql(centers: np.ndarray) -> str:
    return f"array({', '.join(f'{value!r}D' for value in centers.ravel().tolist())})"


def _with_nearest_center(points: DataFrame, num_clusters: int) -> DataFrame:
    """Add the nearest `cluster` in the flattened `centers` array and the squared distance to it (`square`)."""
    squared_distances = [
        " + ".join(
            f"pow({name} - centers[{index}], 2)"
            for index, name in enumerate(FEATURES, cluster * len(FEATURES))
        )
        for cluster in range(num_clusters)
    ]
    return points.selectExpr(
        "*", f"array({', '.join(squared_distances)}) AS squares"
    ).selectExpr(
        *points.columns,
        "int(array_position(squares, array_min(squares)) - 1) AS cluster",
        "array_min(squares) AS square",
    )
