"""Attribution of matches to the recommendation requests that preceded them."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pickwise.functions.times import epoch_micros
from pickwise.operators.joins import prefilter
from pickwise.operators.picks import explode_picks

FOLLOWUP_WINDOW = timedelta(minutes=60)


def find_followup_matches(
    requests: DataFrame, matches: DataFrame, window: timedelta = FOLLOWUP_WINDOW
) -> DataFrame:
    """Join each request to the matches that its player started within `window` after it.

    Both inputs must be deduplicated, and requests must be resolved to a `player_id`.

    This is a range join keyed on player and time bucket, so a request is compared with only two buckets of its
    player's matches, and a hot player is spread over many join keys. Few picks fall in a bucket that has a
    request, and the rest are filtered out before the shuffle.
    """
    window_micros = window // timedelta(microseconds=1)
    request_times = requests.select(
        "request_id", "player_id", epoch_micros(col("requested_at")).alias("asked")
    )
    buckets_sql = f"explode(sequence(asked DIV {window_micros}, (asked + {window_micros}) DIV {window_micros})) AS slot"
    request_times = request_times.selectExpr("*", buckets_sql)
    picks = (
        explode_picks(matches.selectExpr("*", "info.participants.puuid AS players"))
        .filter("seat = array_position(players, player_id) - 1")
        .withColumn("started", epoch_micros(col("match_ts")))
        .selectExpr("*", f"started DIV {window_micros} AS slot")
    )
    return (
        request_times.join(
            prefilter(picks, request_times, "struct(player_id, slot)"),
            ["player_id", "slot"],
        )
        .filter(f"started - asked BETWEEN 0 AND {window_micros - 1}")
        .withColumn("wait_seconds", expr("(started - asked) DIV 1000000"))
        .select(
            "request_id", "match_id", "player_id", "champion", "win", "wait_seconds"
        )
    )
