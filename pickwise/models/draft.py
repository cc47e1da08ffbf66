"""Predict the winner of a ranked match from the ten champions picked."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from pickwise.operators.teams import select_decided_matches
from pickwise.rules import TEAM_SIZE, TEAMS
from pickwise.sources.folders import Folder

# L2 regularization strength: the inverse variance of a zero-mean prior on each champion's log-odds effect.
PRIOR_PRECISION = 50

_PROBABILITY_EPSILON = 1e-9


def extract_complete_drafts(matches: DataFrame) -> DataFrame:
    """Return ranked matches that have a timestamp, two full teams of non-null champions and a clear winner.

    `first` and `second` list each team's champions, and `won` indicates whether the first team won.
    """
    first_team_ids, second_team_ids = (
        f"array_repeat({team}, {TEAM_SIZE})" for team in TEAMS
    )
    return (
        select_decided_matches(matches)
        .selectExpr("*", f"winners.teamId = {first_team_ids} AS won")
        .selectExpr(
            "*",
            "if(won, winners, losers) AS first",
            "if(won, losers, winners) AS second",
        )
        .filter(
            f"first.teamId = {first_team_ids} AND second.teamId = {second_team_ids}"
        )
        .filter(
            "forall(concat(first, second), seated -> seated.championName IS NOT NULL)"
        )
        .select(
            "match_id", "match_ts", "first.championName", "second.championName", "won"
        )
        .toDF("match_id", "match_ts", "first", "second", "won")
    )


def train(
    drafts: DataFrame, path: str, prior_precision: float = PRIOR_PRECISION
) -> PipelineModel:
    """Fit a logistic regression model and save it as the next version under `path`.

    The model has no stages unless both outcomes occur. Each match yields one training example per team, so a
    champion's effect is symmetric between the two sides. `drafts` is scanned several times, so materialize it first.
    """
    match_count, win_count = drafts.selectExpr("count(*)", "count_if(won)").first()
    model = PipelineModel([])
    if 0 < win_count < match_count:
        examples_sql = f"{_draft_tokens_sql('first', 'second')}, double(won), {_draft_tokens_sql('second', 'first')}, double(NOT won)"
        classifier = LogisticRegression(
            regParam=prior_precision / (2 * match_count),
            fitIntercept=False,
            standardization=False,
            tol=1e-4,
        )
        pipeline = Pipeline(
            stages=[CountVectorizer(inputCol="view", outputCol="features"), classifier]
        )
        model = pipeline.fit(
            drafts.selectExpr(f"stack(2, {examples_sql}) AS (view, label)")
        )
    version_path = (
        f"{path}/version-{Folder(drafts.sparkSession, path).entry_count():06}"
    )
    model.save(version_path)
    Folder(drafts.sparkSession, version_path).mark("_SUCCESS")
    return model


def load(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version that has a `_SUCCESS` marker."""
    for version in reversed(Folder(spark, path).names()):
        if Folder(spark, f"{path}/{version}").holds("_SUCCESS"):
            return PipelineModel.load(f"{path}/{version}")
    raise FileNotFoundError(f"{path} holds no draft model")


def predict(model: PipelineModel, drafts: DataFrame) -> DataFrame:
    """Add the `probability` that the first team wins: strictly between 0 and 1, or 0.5 if the model has no stages."""
    if not model.stages:
        return drafts.selectExpr("*", "0.5D AS probability")
    scored = model.transform(
        drafts.selectExpr("*", f"{_draft_tokens_sql('first', 'second')} AS view")
    )
    clamped = f"least(greatest(chances[1], {_PROBABILITY_EPSILON}), 1 - {_PROBABILITY_EPSILON}) AS probability"
    return scored.withColumn("chances", vector_to_array("probability")).selectExpr(
        *drafts.columns, clamped
    )


def _draft_tokens_sql(team: str, opponent: str) -> str:
    """Build the SQL expression for a draft's feature tokens from the perspective of `team`."""
    allies = f"transform({team}, name -> 'ally ' || name)"
    enemies = f"transform({opponent}, name -> 'enemy ' || name)"
    return f"concat(array('side {team}'), {allies}, {enemies})"
