"""Queries that build player histories from handles and match documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pickwise.functions.times import timestamp_literal
from pickwise.jobs import builds, erasure
from pickwise.jobs.requests import RequestBatch
from pickwise.jobs.stores import AccountStore, HistoryStore
from pickwise.operators import accounts, history, quality, suggestions
from pickwise.plans.datasets import Datasets
from pickwise.rules import COUNTERS, CUTOFF
from pickwise.sources import files


def resolve_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the handle in each request and resolve it to a player.

    A handle resolves to the player most recently seen with it. The `status` is 'ok', 'bad_handle' or
    'unknown_account'.
    """
    return (
        Datasets(spark, data_dir)
        .requests()
        .select("request_id", "name", "tag", "player_id", "status")
    )


def suggest_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known handle for each requested handle that matched no account.

    Ignoring case and whitespace, a suggestion differs by at most one character, such as a missing '#'.
    """
    data = Datasets(spark, data_dir)
    requests_df = accounts.deduplicate_requests(data.read("lookups"))
    return suggestions.suggest_handles(
        requests_df, accounts.get_handle_owners(data.read("accounts"))
    )


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the account log in two batches and return the current handle of each open account.

    The latest record per player takes precedence. A record with no name and no tag closes the account.
    """
    data = Datasets(spark, data_dir)
    store = AccountStore(spark, data.output("account-store"))
    is_before_cutoff = col("seen_at") < timestamp_literal(CUTOFF)
    store.upsert("early", data.read("accounts").filter(is_before_cutoff))
    return store.upsert("late", data.read("accounts").filter(~is_before_cutoff))


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts, publish and verify the cleaned tables, and report what was erased per player.

    Their account records, match index entries and requests are deleted. Their id and name are removed from
    match participant records, so the meta and other players' histories are unaffected.
    """
    data = Datasets(spark, data_dir)
    return erasure.erase_closed_accounts(data, data.output("cleaned"))


def player_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity periods for each player's names, used to link old histories to current handles.

    Each period ends when the next begins, and the last is open-ended. Reusing a name starts a new period.
    """
    return accounts.build_name_periods(
        Datasets(spark, data_dir).careers(known=["player_name"])
    )


def flatten_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the match store into one typed row per participant, deduplicated by match.

    Values are unchanged, except that an empty role becomes null and the version is truncated to its patch.
    """
    match_cols = ["match_id", "seat", "match_ts", "game_mode", "patch", "duration"]
    participant_cols = [
        "player_id",
        "player_name",
        "champion",
        "role",
        "individual_role",
        "team",
        "win",
    ]
    return (
        Datasets(spark, data_dir)
        .picks()
        .select(*match_cols, *participant_cols, *COUNTERS)
    )


def match_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the match documents that violate each data quality rule the recommender depends on.

    Returns one row per rule, with an example if it is violated. Individual violations are also persisted.
    """
    data = Datasets(spark, data_dir)
    return builds.publish_violations(
        data.matches(), data.read("champions"), data.output("findings")
    )


def fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the indexed matches that still need fetching, with the number of histories that depend on each.

    The `state` is 'missing', 'failed' or 'empty'. Prioritizing by `waiting_players` fills the most gaps first.
    """
    data = Datasets(spark, data_dir)
    return quality.fetch_backlog(data.read("match_index"), data.matches("win"))


def build_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the latest matches of each indexed player and publish them as CSV.

    Returns one row per player and match. The latest 50 are selected before validation, so an invalid match
    is not replaced by an older one; it is recorded in a table of skipped matches.
    """
    data = Datasets(spark, data_dir)
    return builds.publish_history(
        data.slots(), data.output("history"), data.output("skipped")
    )


def collect_requested_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history of requested players only, with each player's request count.

    Invalid handles, unknown accounts and skipped matches are written alongside the CSV and never fail the run.
    """
    data = Datasets(spark, data_dir)
    return RequestBatch(data.read("lookups"), data).publish_history(
        data.output("requested")
    )


def history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recent matches excluded from each player's history, with the rejection reason.

    The reasons are 'no_document', 'no_participants', 'player_absent' and 'null_field'. For 'null_field',
    `field` names the field that was null.
    """
    data = Datasets(spark, data_dir)
    return files.write_parquet(
        history.find_skipped_matches(data.slots()), data.output("skipped")
    )


def history_from_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histories for all players in the match documents, without using the service's match index.

    Timestamps come from the documents, and matches without one sort as oldest.
    """
    return history.history_from_matches(Datasets(spark, data_dir).history_matches())


def history_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored histories with the matches since the cutoff and return the added and evicted rows.

    Only players with new matches are updated, and the resulting store matches a full rebuild.
    """
    data = Datasets(spark, data_dir)
    match_index_df = data.read("match_index")
    matches_df = data.history_matches()
    is_before_cutoff = col("match_ts") < timestamp_literal(CUTOFF)
    store = HistoryStore(spark, data.output("history-store"))
    store.update("early", match_index_df.filter(is_before_cutoff), matches_df)
    changes_df = store.update(
        "late", match_index_df.filter(~is_before_cutoff), matches_df
    )
    return changes_df.select(
        "player_id", "match_id", "change", "match_ts", "champion", "role"
    )
