"""Point-in-time recommendations, based on each player's history as of the request time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pickwise.operators.history import IS_USABLE, build_all_slots
from pickwise.operators.joins import HotKeys
from pickwise.operators.ordered import running_total
from pickwise.operators.profiles import build_profiles
from pickwise.operators.recommender import PROFILE_COLUMNS, recommend
from pickwise.rules import HISTORY_LENGTH
from pickwise.sources.scratch import materialize

_MOMENT_KEYS = ("player_id", "moment")


def build_timeline(
    resolved_requests: DataFrame, index: DataFrame, matches: DataFrame
) -> DataFrame:
    """Materialize each player's requests and indexed matches, with `moment` as their running match count."""
    requests = resolved_requests.filter("status = 'ok'").selectExpr(
        "player_id", "requested_at AS at", "request_id"
    )
    slots = build_all_slots(index, matches, requests).selectExpr(
        "player_id",
        "match_ts AS at",
        "match_id",
        "champion",
        "role",
        f"{IS_USABLE} AS is_usable",
    )
    events = slots.unionByName(requests, allowMissingColumns=True)
    events = events.withColumn("is_match", expr("int(match_id IS NOT NULL)"))
    # A request has a null match ID, so it sorts before a match with the same timestamp.
    timeline = running_total(events, ["player_id"], ["at", "match_id"], "is_match")
    columns = [
        "player_id",
        "running_total AS moment",
        "request_id",
        "champion",
        "role",
        "is_usable",
    ]
    return materialize(timeline.selectExpr(*columns), "timeline")


def replay_requests(
    timeline: DataFrame,
    champions: DataFrame,
    offers: DataFrame,
    length: int = HISTORY_LENGTH,
) -> DataFrame:
    """Compute recommendations for each request using only the matches its player had played by then.

    Requests that follow the same match share a history, so each player and `moment` is scored only once.
    """
    requests = timeline.filter("request_id IS NOT NULL").select(
        "request_id", *_MOMENT_KEYS
    )
    histories = _build_histories_as_of(
        requests.select(*_MOMENT_KEYS).distinct(), timeline.filter("is_usable"), length
    )
    profiles = build_profiles(histories, champions, [*_MOMENT_KEYS, "block"])
    profiles = profiles.selectExpr(
        *_MOMENT_KEYS, "int(games) AS history_games", *PROFILE_COLUMNS
    )
    recommendations = recommend(
        materialize(profiles, "profiles"), offers, keys=[*_MOMENT_KEYS, "history_games"]
    )
    return (
        HotKeys(requests, _MOMENT_KEYS)
        .join(requests, recommendations)
        .select(
            "request_id",
            "rank",
            "player_id",
            "history_games",
            "champion",
            "role",
            "score",
        )
    )


def _build_histories_as_of(
    moments: DataFrame, match_events: DataFrame, length: int
) -> DataFrame:
    """Join each moment to the player's matches numbered from `moment - length + 1` to `moment`.

    This is a binned range join. Each match is replicated to its own block of size `length` and to the next,
    so a join key holds at most `length` moments and twice as many matches, however active the player is.
    """
    block_expr = (
        f"explode(array(moment DIV {length}, moment DIV {length} + 1)) AS block"
    )
    binned_matches = match_events.selectExpr(
        "player_id", "moment AS number", "champion", "role", block_expr
    )
    return (
        moments.selectExpr("*", f"moment DIV {length} AS block")
        .join(binned_matches.hint("merge"), ["player_id", "block"])
        .filter(f"number BETWEEN moment - {length - 1} AND moment")
    )
