"""Streaming jobs over player lookup requests."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pickwise.concurrency import run_concurrently
from pickwise.operators.accounts import match_owners
from pickwise.operators.followups import FOLLOWUP_WINDOW, find_followup_matches
from pickwise.operators.joins import HotKeys, prefilter
from pickwise.operators.relational import exprs
from pickwise.sources import schemas
from pickwise.sources.merge_table import MergeTable, Transform
from pickwise.streaming.arrivals import ArrivalLog, Arrivals
from pickwise.streaming.base import StreamJob

_TOP_CHAMPION_COLUMNS = ("first_champion", "second_champion", "third_champion")
_ANSWER_STATUS = """
    CASE
        WHEN status <> 'ok' THEN status
        WHEN has_history IS NULL THEN 'no_history'
        WHEN first_champion IS NULL THEN 'no_candidates'
        ELSE 'ok'
    END AS status
"""


def prepare_answers(
    owners: DataFrame, profiles: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return each known handle with its owner, a `has_history` flag and the top three recommended champions."""
    pivots = [
        f"max(if(rank = {rank}, champion, NULL)) AS {name}"
        for rank, name in enumerate(_TOP_CHAMPION_COLUMNS, 1)
    ]
    top_champions = recommendations.groupBy("player_id").agg(*exprs(*pivots))
    player_answers = profiles.selectExpr("player_id", "true AS has_history").join(
        top_champions, "player_id", "left"
    )
    return HotKeys(owners, ["player_id"]).join(owners, player_answers, "left")


class LookupService(StreamJob):
    """Write one answer per request, including failed lookups, using the stored output of `prepare_answers`."""

    inputs = ("lookups",)

    _LOG = (
        "request_id bigint, player_id string, status string, "
        "first_champion string, second_champion string, third_champion string"
    )

    def __init__(self, spark: SparkSession, folder: str, answers: DataFrame) -> None:
        super().__init__(
            spark, folder, MergeTable(spark, f"{folder}/answers", self._LOG)
        )
        schema = schemas.input_schema("lookups")
        self._requests = ArrivalLog(
            spark, f"{folder}/requests", schema, ["request_id"], "requested_at"
        )
        self._answers = answers

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        new_requests = self._requests.admit(batch_df, batch_id).rows
        resolved_requests = new_requests.transform(
            _make_resolver(new_requests, self._answers)
        )
        answers = resolved_requests.selectExpr(
            "request_id", "player_id", _ANSWER_STATUS, *_TOP_CHAMPION_COLUMNS
        )
        self.table.apply(str(batch_id), answers)


class LookupFollowups(StreamJob):
    """Join requests with matches, in either arrival order, to find what players picked soon after a lookup.

    Both streams are logged. Each batch joins new requests with all matches so far, and new matches with earlier
    requests, so each pair is emitted exactly once. `owners` is the stored output of `get_handle_owners`.
    """

    inputs = ("lookups", "matches")
    pick_columns = ("player_id", "champion", "win")

    _REQUESTS = "request_id bigint, requested_at timestamp_ntz, player_id string"
    _LOG = (
        "request_id bigint, match_id string, player_id string, champion string, win boolean, "
        "wait_seconds bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        owners: DataFrame,
        window: timedelta = FOLLOWUP_WINDOW,
    ) -> None:
        if window > timedelta(weeks=1):
            raise ValueError(
                "Only neighboring weeks are joined, so the window cannot be longer than one"
            )
        super().__init__(
            spark, folder, MergeTable(spark, f"{folder}/followups", self._LOG)
        )
        request_schema = self._REQUESTS
        match_schema = schemas.match_schema(self.pick_columns)
        self._requests = ArrivalLog(
            spark, f"{folder}/requests", request_schema, ["request_id"], "requested_at"
        )
        self._matches = ArrivalLog(
            spark, f"{folder}/matches", match_schema, ["match_id"], "match_ts"
        )
        self._owners = owners
        self._window = window

    def transform(self, lookups: DataFrame, matches: DataFrame) -> DataFrame:
        return lookups.unionByName(matches, allowMissingColumns=True)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        lookups = batch_df.filter("request_id IS NOT NULL").select(
            "request_id", "requested_at", "handle"
        )
        requests, matches = run_concurrently(
            self.spark,
            lambda: self._admit_requests(lookups, batch_id),
            lambda: self._matches.admit(
                batch_df.select("match_id", "match_ts", "info"), batch_id
            ),
        )
        all_matches = self._matches.read(
            requests.weeks | {week + 1 for week in requests.weeks}
        )
        all_requests = self._requests.read(
            matches.weeks | {week - 1 for week in matches.weeks}
        )
        new_request_pairs = find_followup_matches(
            requests.rows, all_matches, self._window
        )
        new_match_pairs = find_followup_matches(
            all_requests.filter(f"batch < {batch_id}"), matches.rows, self._window
        )
        self.table.apply(str(batch_id), new_request_pairs.union(new_match_pairs))

    def _admit_requests(self, lookups: DataFrame, batch_id: int) -> Arrivals:
        resolve = _make_resolver(lookups, self._owners)

        def resolve_player_ids(new_requests: DataFrame) -> DataFrame:
            return (
                resolve(new_requests)
                .filter("status = 'ok'")
                .drop("name", "tag", "status")
            )

        return self._requests.admit(lookups, batch_id, resolve_player_ids)


def _make_resolver(batch_df: DataFrame, owners: DataFrame) -> Transform:
    """Return a transform that resolves this batch's handles, prefiltering `owners` to reduce the shuffle."""
    candidate_owners = prefilter(owners, batch_df, "handle")
    return partial(
        match_owners, owners=candidate_owners, hot_handles=HotKeys(batch_df, ["handle"])
    )
