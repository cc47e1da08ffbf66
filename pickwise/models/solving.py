"""Distributed fixed-point solver shared by the champion rankings, which iterate over tables of champion pairs.

Plain fixed-point iteration can take hundreds of iterations. Anderson acceleration (Walker and Ni, 2011) needs
about twenty: it starts each one from the combination of recent results that minimizes the combined residual.
The mixing weights are computed from a few global aggregates, and nothing else is collected to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pickwise.sources.scratch import materialize

TOLERANCE = 1e-10
MAX_ITERATIONS = 500

_ANDERSON_WINDOW = 8


def solve_fixed_point(
    initial: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows of `initial` with `value` converged to a fixed point of `update_fn`, within `TOLERANCE`.

    `update_fn` must preserve all input rows and columns, and add each row's next value as `stepped`.
    """
    zeros = f"array_repeat(0D, {_ANDERSON_WINDOW})"
    state = materialize(
        initial.selectExpr("*", f"{zeros} AS results", f"{zeros} AS changes"), "pass"
    )
    if state.isEmpty():
        return state.select(*initial.columns)
    gram_matrix = np.zeros((_ANDERSON_WINDOW, _ANDERSON_WINDOW))
    for _ in range(MAX_ITERATIONS):
        materialized, max_residual, dot_products = _materialize_iteration(
            update_fn(state), initial.columns
        )
        if max_residual <= TOLERANCE:
            return materialized.withColumn("value", expr("results[0]")).select(
                *initial.columns
            )
        gram_matrix[1:, 1:] = gram_matrix[:-1, :-1].copy()
        gram_matrix[0] = gram_matrix[:, 0] = dot_products
        weights = ", ".join(
            f"{weight!r}D" for weight in _anderson_weights(gram_matrix).tolist()
        )
        weighted_sum = f"aggregate(zip_with(results, array({weights}), (a, b) -> a * b), 0D, (a, b) -> a + b)"
        state = materialized.withColumn("value", expr(weighted_sum))
    raise ArithmeticError(f"No convergence within {MAX_ITERATIONS} passes")


def _materialize_iteration(
    updated: DataFrame, columns: list[str]
) -> tuple[DataFrame, float, list[float]]:
    """Return the materialized state, its maximum scaled residual, and the residual's dot products with recent ones."""
    with_history = updated.selectExpr(
        *columns,
        f"concat(array(stepped), slice(results, 1, {_ANDERSON_WINDOW - 1})) AS results",
        f"concat(array(stepped - value), slice(changes, 1, {_ANDERSON_WINDOW - 1})) AS changes",
    )
    state = materialize(with_history, "pass")
    dot_products = ", ".join(
        f"sum(changes[0] * changes[{lag}])" for lag in range(_ANDERSON_WINDOW)
    )
    return (
        state,
        *state.selectExpr(
            "max(abs(changes[0]) / greatest(abs(value), 1))", f"array({dot_products})"
        ).first(),
    )


def _anderson_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimize the norm of the combined residual. Zero residuals get weight 0."""
    norms = np.sqrt(gram_matrix.diagonal())
    scale = np.divide(1, norms, out=np.zeros(len(norms)), where=norms > 0)
    weights = (
        scale
        * np.linalg.lstsq(
            gram_matrix * np.outer(scale, scale) + 1e-10 * np.eye(len(scale)), scale
        )[0]
    )
    return weights / weights.sum()
