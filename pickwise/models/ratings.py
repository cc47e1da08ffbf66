"""Weekly Elo-style player ratings from ranked results, and the champion meta per rating band."""

from pyspark.sql import DataFrame

from pickwise.functions.times import week_number
from pickwise.operators.joins import HotKeys, join_lookup
from pickwise.operators.meta import count_picks
from pickwise.operators.picks import unpack_participants
from pickwise.operators.relational import exprs, share_of_group
from pickwise.operators.teams import select_decided_matches
from pickwise.rules import TEAM_SIZE
from pickwise.sources.scratch import materialize

INITIAL_RATING = 1500
# Rating difference at which the stronger team is ten times as likely to win as to lose.
RATING_SCALE = 400
# Pseudo-count added to a player's weekly games, so that a few matches change the rating only slightly.
DAMPING_GAMES = 20
# Width of the bands that matches are bucketed into by mean rating when computing the meta.
RATING_BAND = 50


def extract_rated_matches(matches: DataFrame) -> DataFrame:
    """Return the `week`, `winners` and `losers` of each timestamped ranked match with ten distinct players."""
    return (
        _filter_ten_player_matches(matches)
        .withColumn("week", week_number("match_ts"))
        .selectExpr(
            "week", "match_id", "winners.puuid AS winners", "losers.puuid AS losers"
        )
    )


def compute_player_ratings(documents: DataFrame) -> DataFrame:
    """Compute `games`, `wins` and the final `rating` for every player with a rated match.

    Weeks are processed sequentially because each depends on the previous one. All matches in a week use the
    ratings from the start of that week, so they run in parallel, and each iteration reads only its own partition.
    """
    matches = materialize(
        extract_rated_matches(documents).hint("rebalance", "week"),
        "rated-matches",
        "week",
    )
    participants = matches.selectExpr(
        "*", "posexplode(concat(winners, losers)) AS (place, player_id)"
    ).selectExpr(
        "week", "match_id", "player_id", f"if(place < {TEAM_SIZE}, 1, -1) AS sign"
    )
    hot_players = HotKeys(participants, ["player_id"])
    rating_diff = (
        f"sum(sign * coalesce(gain, 0)) OVER (PARTITION BY match_id) / {TEAM_SIZE}"
    )
    residual = f"sign / (1 + pow(10, {rating_diff} / {RATING_SCALE}))"
    weekly_gain = f"{RATING_SCALE} * coalesce(sum(surprise), 0) / (count(surprise) + {DAMPING_GAMES})"
    aggregations = exprs(
        "sum(games) AS games", "sum(wins) AS wins", f"sum(gain) + {weekly_gain} AS gain"
    )

    ratings = participants.limit(0).selectExpr(
        "player_id", "0L AS games", "0L AS wins", "0D AS gain"
    )
    for (week,) in sorted(matches.select("week").distinct().collect()):
        rated = hot_players.join(participants.filter(f"week = {week}"), ratings, "left")
        results = rated.selectExpr(
            "player_id", "1L", "bigint(sign > 0)", "0D", residual
        )
        combined = ratings.selectExpr("*", "double(NULL) AS surprise").union(results)
        ratings = materialize(
            combined.groupBy("player_id").agg(*aggregations), "ratings"
        )
    return ratings.selectExpr(
        "player_id", "games", "wins", f"{INITIAL_RATING} + gain AS rating"
    )


def meta_by_rating(
    documents: DataFrame, ratings: DataFrame, band_width: int = RATING_BAND
) -> DataFrame:
    """Compute the meta of the rated matches, bucketed by the mean of their players' materialized `ratings`.

    `rating_from` is the band's lower bound. `pick_share` is the champion's share of its role's picks in the band.
    """
    matches = _filter_ten_player_matches(documents)
    participants = matches.selectExpr(
        "match_id", "explode(concat(winners, losers)) AS participant"
    )
    band_start = f"int(floor(avg(rating) OVER (PARTITION BY match_id) / {band_width}) * {band_width}) AS rating_from"
    rated = join_lookup(
        unpack_participants(participants),
        ratings.select("player_id", "rating"),
        ["player_id"],
    )
    return (
        count_picks(
            rated.selectExpr("*", band_start), "rating_from", "champion", "role"
        )
        .withColumn("pick_share", share_of_group("games", "rating_from", "role"))
        .selectExpr(
            "rating_from",
            "champion",
            "role",
            "games",
            "wins / games AS win_rate",
            "pick_share",
        )
    )


def _filter_ten_player_matches(matches: DataFrame) -> DataFrame:
    distinct_players = "array_compact(array_union(winners.puuid, losers.puuid))"
    return select_decided_matches(matches).filter(
        f"size({distinct_players}) = {2 * TEAM_SIZE}"
    )
