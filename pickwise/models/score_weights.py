"""Learn score weights from the candidates that players later picked.

There are hundreds of examples per player but only five coefficients, so the fit uses Newton's method: each
iteration is one aggregation over the materialized examples, and a few iterations are enough. MLlib's solver
would cache all examples and scan them dozens of times.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, lit

from pickwise.rules import SCORE_TERMS, Weights
from pickwise.sources import files
from pickwise.sources.scratch import materialize

PENALTY = 1e-5

# Stop once the predicted relative decrease in loss from another iteration falls below this threshold.
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100
_SCHEMA = "term string, weight double, examples bigint, positives bigint"


def fit_score_weights(
    candidates: DataFrame, path: str, penalty: float = PENALTY
) -> DataFrame:
    """Fit a logistic regression of adoption on the unscaled score terms and write one row per coefficient.

    `candidates` must include each player's `adopted` champions. The objective is the mean log loss plus `penalty`
    times the sum of the squared weights (L2). All weights are null unless both classes are present.
    """
    label = "double(array_contains(adopted, champion)) AS label"
    examples = materialize(candidates.selectExpr(label, *SCORE_TERMS), "examples")
    total, positives = examples.selectExpr("count(*)", "count_if(label = 1)").first()
    weights = [None] * (1 + len(SCORE_TERMS))
    if 0 < positives < total:
        weights = _fit_logistic_regression(
            examples, positives / total, penalty
        ).tolist()
    rows = [
        (term, weight, total, positives)
        for term, weight in zip(("intercept", *SCORE_TERMS), weights)
    ]
    return files.write_rows(candidates.sparkSession, rows, _SCHEMA, path)


def load_weights(spark: SparkSession, path: str) -> Weights:
    """Read the fitted weights from `path` for use by the recommender."""
    weights_by_term = dict(
        spark.read.schema(_SCHEMA).parquet(path).select("term", "weight").collect()
    )
    if None in weights_by_term.values():
        raise ValueError(
            "These weights were stored without enough examples to learn from"
        )
    return Weights(*[weights_by_term[term] for term in SCORE_TERMS])


def _fit_logistic_regression(
    examples: DataFrame, base_rate: float, penalty: float
) -> np.ndarray:
    """Return the intercept and weights that minimize the loss, using Newton's method with step halving."""
    ridge = np.diag([0] + [2 * penalty] * len(SCORE_TERMS))
    best_coefs = np.array(
        [np.log(base_rate / (1 - base_rate))] + [0] * len(SCORE_TERMS)
    )
    best_loss = np.inf
    step = np.zeros_like(best_coefs)
    for _ in range(_MAX_ITERATIONS):
        trial_coefs = best_coefs + step
        loss, gradient, hessian = _log_loss(examples, trial_coefs)
        loss += trial_coefs @ ridge @ trial_coefs / 2
        if loss > best_loss:
            step /= 2
            continue
        gradient += ridge @ trial_coefs
        best_coefs = trial_coefs
        best_loss = loss
        step = -np.linalg.lstsq(hessian + ridge, gradient)[0]
        if -gradient @ step / 2 < _TOLERANCE * loss:
            return best_coefs + step
    raise ArithmeticError("Score weights did not converge")


def _log_loss(
    examples: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log loss, its gradient and its Hessian at the given coefficients."""
    features = ("1", *SCORE_TERMS)
    logit = " + ".join(
        f"coefficients[{index}] * {name}" for index, name in enumerate(features)
    )
    # Pass the coefficients through a generator so codegen does not inline them and iterations share compiled code.
    loss, *derivatives = (
        examples.withColumn("coefficients", explode_outer(lit([coefficients.tolist()])))
        .selectExpr("*", f"{logit} AS odds")
        .selectExpr("*", "exp(-abs(odds)) AS tail")
        .selectExpr("*", "if(odds > 0, 1, tail) / (1 + tail) AS chance")
        .selectExpr(
            "avg(greatest(odds, 0) + log1p(tail) - label * odds)",
            *[f"avg((chance - label) * {name})" for name in features],
            *[
                f"avg(chance * (1 - chance) * {a} * {b})"
                for a, b in combinations_with_replacement(features, 2)
            ],
        )
        .first()
    )
    hessian = np.empty((len(features), len(features)))
    upper_indices = np.triu_indices(len(features))
    hessian[upper_indices] = hessian.T[upper_indices] = derivatives[len(features) :]
    return loss, np.array(derivatives[: len(features)]), hessian
