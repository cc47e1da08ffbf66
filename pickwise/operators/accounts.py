"""Handle resolution, account status and player name history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, lag, struct

from pickwise.functions.text import parse_handle
from pickwise.functions.times import epoch_micros
from pickwise.operators.joins import HotKeys
from pickwise.operators.ordered import partition_by_range
from pickwise.operators.picks import PLAY_ORDER
from pickwise.operators.relational import exprs, first_per_group
from pickwise.sources.scratch import materialize


def extract_handle_observations(accounts: DataFrame) -> DataFrame:
    """Return the `handle`, `player_id` and `seen_at` of each account log record with a valid handle."""
    valid_accounts = accounts.filter(
        "NOT contains(name, '#') AND NOT contains(tag, '#')"
    )
    return valid_accounts.selectExpr(
        "concat(name, '#', tag) AS handle", "player_id", "seen_at"
    )


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest observation of each handle. Can be reapplied to its own output."""
    return first_per_group(observations, ["handle"], [desc("seen_at"), "player_id"])


def get_handle_owners(accounts: DataFrame) -> DataFrame:
    """Return the most recent owner of every valid `handle` in the account log."""
    return get_latest_observations(extract_handle_observations(accounts)).drop(
        "seen_at"
    )


def deduplicate_requests(lookups: DataFrame) -> DataFrame:
    """Return one row per request. Duplicates of a request are identical in every column."""
    return lookups.distinct()


def match_owners(
    requests: DataFrame, owners: DataFrame, hot_handles: HotKeys
) -> DataFrame:
    """Replace each request's handle with its `name`, `tag`, owner and `status`.

    The status is 'ok', 'bad_handle' or 'unknown_account'. Hot handles are spread across tasks to avoid join skew.
    """
    status = """
        CASE WHEN halves IS NULL THEN 'bad_handle' WHEN player_id IS NULL THEN 'unknown_account' ELSE 'ok' END
    """
    return (
        hot_handles.join(requests, owners, "left")
        .withColumn("halves", parse_handle(col("handle")))
        .selectExpr("*", "halves.name", "halves.tag", f"{status} AS status")
        .drop("handle", "halves")
    )


def resolve_handles(lookups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deduplicate requests and resolve each handle to a player. Handles must match exactly."""
    return match_owners(
        deduplicate_requests(lookups),
        get_handle_owners(accounts),
        HotKeys(lookups, ["handle"]),
    )


def count_requests_by_player(resolved: DataFrame) -> DataFrame:
    """Count the successfully resolved `requests` for each player."""
    return (
        resolved.filter("status = 'ok'")
        .groupBy("player_id")
        .agg(count("*").alias("requests"))
    )


def latest_answers(answers: DataFrame) -> DataFrame:
    """Return each player's latest account record and earliest `first_seen`. Can be reapplied to its own output."""
    sort_key = struct(
        -epoch_micros(col("seen_at")),
        *exprs("name IS NULL", "name", "tag IS NULL", "tag"),
    )
    return (
        answers.groupBy("player_id")
        .agg(
            F.min(sort_key).alias("current"),
            *exprs("max(seen_at) AS seen_at", "min(first_seen) AS first_seen"),
        )
        .select("player_id", "current.name", "current.tag", "seen_at", "first_seen")
    )


def filter_open_accounts(latest_records: DataFrame) -> DataFrame:
    """Drop closed accounts (null name and tag) from the output of `latest_answers`."""
    return latest_records.dropna("all", subset=["name", "tag"])


def find_closed_accounts(accounts: DataFrame) -> DataFrame:
    """Return the players whose latest account record has a null name and tag, with its timestamp as `closed_at`."""
    latest_records = latest_answers(accounts.selectExpr("*", "seen_at AS first_seen"))
    return latest_records.filter("name IS NULL AND tag IS NULL").selectExpr(
        "player_id", "seen_at AS closed_at"
    )


def build_name_periods(player_picks: DataFrame) -> DataFrame:
    """Return one row per run of consecutive matches that a player played under the same name.

    `player_picks` must have one pick per player and match, with a non-null player name and timestamp. Runs are
    detected within each range partition of the ordered picks, then merged across partition boundaries.
    """
    partitioned = partition_by_range(
        player_picks.select(*PLAY_ORDER, "player_name"), PLAY_ORDER
    )
    range_window = Window.partitionBy("player_id", "range_id").orderBy("range_row")
    runs = (
        partitioned.withColumn("name_before", lag("player_name").over(range_window))
        .withColumn(
            "run", expr("count_if(NOT name_before <=> player_name)").over(range_window)
        )
        .groupBy("player_id", "range_id", "run", "player_name")
        .agg(*exprs("min(match_ts) AS valid_from", "count(*) AS games"))
    )
    runs = materialize(runs, "name-runs")
    periods = (
        runs.join(
            broadcast(_count_periods_before_range(runs)),
            ["player_id", "range_id"],
            "left",
        )
        .groupBy(
            "player_id",
            expr("int(run + coalesce(periods_before, 0)) AS period"),
            "player_name",
        )
        .agg(*exprs("min(valid_from) AS valid_from", "sum(games) AS games"))
    )
    period_ends = periods.selectExpr(
        "player_id", "period - 1 AS period", "valid_from AS valid_to"
    )
    return periods.join(period_ends, ["player_id", "period"], "left").select(
        "player_id", "period", "player_name", "valid_from", "valid_to", "games"
    )


def _count_periods_before_range(runs: DataFrame) -> DataFrame:
    """Count the periods that ended before each range, for the player spanning its boundary (at most one row each)."""
    ranges = runs.groupBy("player_id", "range_id").agg(
        *exprs(
            "max(run) AS runs",
            "min_by(player_name, run) AS opens",
            "max_by(player_name, run) AS closes",
        )
    )
    player_window = Window.partitionBy("player_id").orderBy("range_id")
    return (
        ranges.withColumn(
            "continues", lag("closes").over(player_window) == col("opens")
        )
        .withColumn(
            "periods", expr("sum(runs - if(continues, 1, 0))").over(player_window)
        )
        .filter("continues IS NOT NULL")
        .selectExpr("player_id", "range_id", "periods - runs AS periods_before")
    )
