"""Learn champion embeddings from pick sequences and use them to impute catalog features.

Champions picked in similar contexts get similar vectors. Counting co-occurrences and factorizing their pointwise
mutual information (PMI) learns what skip-gram would (Levy and Goldberg, 2014), in a single pass.
"""

from functools import partial

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, lit

from pickwise.concurrency import run_concurrently
from pickwise.operators.ordered import split_into_overlapping_blocks, with_position
from pickwise.operators.picks import PLAY_ORDER
from pickwise.rules import BOT, FEATURE_SCALE, FEATURES
from pickwise.sources.scratch import materialize

DIMENSIONS = 16

# This mode assigns champions at random, so its picks say nothing about player preference.
_RANDOM_MODE = "BRAWL"
# Feature hashing maps any number of contexts to this many buckets (Weinberger et al., 2009).
CONTEXT_FOLDS = 1_024
# Added to both observed and expected counts, so that rare champions stay near the origin.
_SMOOTHING = 5
_RIDGE_PENALTY = 0.05


def count_contexts(pick_history: DataFrame, window_size: int = 5) -> DataFrame:
    """Count how often a human picked `champion` within `window_size` matches of a different champion, `context`.

    `pick_history` must have one timestamped pick with a non-null champion per player and match.
    """
    eligible_picks = pick_history.filter(
        f"player_id <> '{BOT}' AND NOT game_mode <=> '{_RANDOM_MODE}'"
    )
    sequence = eligible_picks.select(*PLAY_ORDER, "champion")
    lags_sql = ", ".join(
        f"lag(champion, {offset}) OVER (PARTITION BY player_id, block ORDER BY position)"
        for offset in range(1, window_size + 1)
    )
    return (
        split_into_overlapping_blocks(with_position(sequence, PLAY_ORDER), window_size)
        .selectExpr("is_context", "champion AS later", f"array({lags_sql}) AS earlier")
        .filter("NOT is_context")
        .selectExpr("later", "explode(earlier) AS earlier")
        .filter("earlier <> later")
        .groupBy("earlier", "later")
        .count()
        .selectExpr(
            "stack(2, earlier, later, later, earlier) AS (champion, context)", "count"
        )
        .groupBy("champion", "context")
        .agg(F.sum("count").alias("count"))
    )


def fit_champion_embeddings(
    pick_history: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return an embedding `vector` and the total co-occurrence count, `contexts`, for each champion that has any."""
    counts = materialize(count_contexts(pick_history), "contexts")
    pmi = materialize(_mutual_information(counts), "information")
    if (first_row := pmi.first()) is None:
        return pmi.withColumnRenamed("information", "vector")
    pca = PCA(
        k=min(dimensions, len(first_row.information)),
        inputCol="information",
        outputCol="vector",
    )
    pmi = pmi.withColumn("information", array_to_vector("information"))
    projected = pca.fit(pmi).transform(pmi)
    return projected.select(
        "champion", "contexts", vector_to_array("vector").alias("vector")
    )


def impute_features(embeddings: DataFrame, champions: DataFrame) -> DataFrame:
    """Return all champions from either input, with null or all-zero features imputed.

    Each feature is regressed on the embeddings of the champions that have it. `estimated` flags rows with at
    least one imputed value; missing features stay null for champions without an embedding.
    """
    is_all_zero = " AND ".join(f"{name} <=> 0" for name in FEATURES)
    feature_exprs = [
        f"if({is_all_zero}, NULL, double({name})) AS {name}" for name in FEATURES
    ]
    rows = materialize(
        embeddings.join(
            champions.selectExpr("champion", *feature_exprs), "champion", "full"
        ),
        "vectors",
    )
    estimates = run_concurrently(
        rows.sparkSession,
        *[partial(_estimate_feature, rows, name) for name in FEATURES],
    )
    imputed = {
        name: coalesce(name, estimate) for name, estimate in zip(FEATURES, estimates)
    }
    is_imputed = ~array(*FEATURES).eqNullSafe(array(*imputed.values()))
    return rows.withColumn("estimated", is_imputed).withColumns(imputed)


def _mutual_information(counts: DataFrame) -> DataFrame:
    """Compute each champion's smoothed PMI with every context bucket, as the array column `information`."""
    champion_bucket, context_bucket = (
        f"pmod(xxhash64({name}), {CONTEXT_FOLDS})" for name in ("champion", "context")
    )
    bucket_counts = counts.groupBy("champion", expr(f"{context_bucket} AS id")).agg(
        F.sum("count").alias("count")
    )
    bucket_totals = bucket_counts.groupBy("id").agg(F.sum("count").alias("total"))
    # A champion is never counted as its own context, so exclude it from the expected count too.
    expected_sql = f"contexts / all_contexts * (fold.total - if(fold.id = {champion_bucket}, contexts, 0))"
    pmi_sql = f"ln((coalesce(seen[fold.id], 0) + {_SMOOTHING}) / ({expected_sql} + {_SMOOTHING}))"
    return (
        bucket_counts.groupBy("champion")
        .agg(
            F.sum("count").alias("contexts"),
            expr("map_from_entries(collect_list(struct(id, count))) AS seen"),
        )
        .withColumn(
            "folds",
            bucket_totals.selectExpr("sort_array(collect_list(struct(*)))").scalar(),
        )
        .withColumn("all_contexts", counts.select(F.sum("count")).scalar())
        .selectExpr(
            "champion",
            "contexts",
            f"transform(folds, fold -> {pmi_sql}) AS information",
        )
    )


def _estimate_feature(rows: DataFrame, feature: str) -> Column:
    training_df = rows.dropna(subset=["vector", feature]).withColumn(
        "features", array_to_vector("vector")
    )
    if training_df.select(feature).distinct().count() < 2:
        return lit(None).cast("double")
    model = LinearRegression(
        labelCol=feature, regParam=_RIDGE_PENALTY, solver="normal"
    ).fit(training_df)
    terms = [f"{weight}D * vector[{i}]" for i, weight in enumerate(model.coefficients)]
    prediction_sql = " + ".join([f"{model.intercept}D", *terms])
    return expr(
        f"if(vector IS NULL, NULL, least(greatest({prediction_sql}, 0), {FEATURE_SCALE}))"
    )
