"""Naive Bayes classifier that predicts a pick's role from its champion and match counters.

The model is a table of counts and sums per champion and role, so training is a single aggregation.
Missing counters are left out of the likelihood.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from pickwise.functions.times import timestamp_literal
from pickwise.operators.joins import join_lookup
from pickwise.operators.picks import flatten_picks
from pickwise.operators.relational import exprs, share_of_total
from pickwise.rules import COUNTERS

# Counters are normalized to this match duration in seconds and log-transformed, making them roughly Gaussian.
_STANDARD_DURATION = 1_800
# Smoothing pseudo-count per champion, split across roles according to the overall role distribution.
_PRIOR_PICKS = 2.5


def split_picks(matches: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split picks into a training set (those with a role, before `cutoff`) and all remaining picks."""
    is_before_cutoff = (col("match_ts") < timestamp_literal(cutoff)).eqNullSafe(True)
    has_missing_role = expr(
        "exists(info.participants.teamPosition, role -> nullif(role, '') IS NULL)"
    )
    return (
        flatten_picks(matches.filter(is_before_cutoff)).filter("role IS NOT NULL"),
        flatten_picks(matches.filter(~is_before_cutoff | has_missing_role)).filter(
            ~is_before_cutoff | isnull("role")
        ),
    )


def train(picks: DataFrame) -> DataFrame:
    """Train on labeled picks, returning the `picks` count and each counter's moments per champion and role."""
    moments = [
        moment
        for name in COUNTERS
        for moment in (
            f"count({name}_pace) AS {name}_count",
            f"sum({name}_pace) AS {name}_sum",
            f"sum({name}_pace * {name}_pace) AS {name}_squares",
        )
    ]
    labeled = _with_counter_rates(picks.filter("role IS NOT NULL"))
    return labeled.groupBy("champion", "role").agg(
        *exprs("count(*) AS picks", *moments)
    )


def predict(model: DataFrame, picks: DataFrame) -> DataFrame:
    """Add `predicted_role`: the most likely role seen in training, or null if the materialized model is empty."""
    role_counts = model.groupBy("champion").agg(
        expr("map_from_entries(collect_list(struct(role, picks))) AS habits")
    )
    log_prior = f"ln(coalesce(habits[r.role], 0) + {_PRIOR_PICKS}D * r.share)"
    log_likelihoods = [
        f"coalesce(r.{name}_height - pow({name}_pace - r.{name}_mean, 2) / (2 * r.{name}_variance), 0)"
        for name in COUNTERS
    ]
    log_posterior = " + ".join([log_prior, *log_likelihoods])
    most_likely = (
        f"array_min(transform(roles, r -> struct(-({log_posterior}), r.role AS role)))"
    )
    return (
        join_lookup(_with_counter_rates(picks), role_counts, ["champion"], "left")
        .withColumn(
            "roles",
            _role_distributions(model).selectExpr("collect_list(struct(*))").scalar(),
        )
        .selectExpr(*picks.columns, f"{most_likely}.role AS predicted_role")
    )


def _with_counter_rates(picks: DataFrame) -> DataFrame:
    def log_rate_sql(name: str) -> str:
        log_rate = f"log1p({name} / duration * {_STANDARD_DURATION})"
        return f"if({name} >= 0 AND duration > 0, {log_rate}, NULL) AS {name}_pace"

    return picks.selectExpr("*", *map(log_rate_sql, COUNTERS))


def _role_distributions(model: DataFrame) -> DataFrame:
    """Return each role's share of all picks and the Gaussian parameters of each counter's log rate."""
    gaussian_params = []
    for name in COUNTERS:
        mean = f"try_divide(sum({name}_sum), sum({name}_count))"
        # Smooth with one extra unit of squared error to keep the variance of a rare role away from zero.
        variance = f"(sum({name}_squares) - sum({name}_sum) * {mean} + 1) / (sum({name}_count) + 1)"
        log_norm = f"-ln(2 * pi() * {variance}) / 2"
        gaussian_params += [
            f"{mean} AS {name}_mean",
            f"{variance} AS {name}_variance",
            f"{log_norm} AS {name}_height",
        ]
    roles = model.groupBy("role").agg(*exprs("sum(picks) AS picks", *gaussian_params))
    return roles.withColumn("share", share_of_total(model, "picks"))
