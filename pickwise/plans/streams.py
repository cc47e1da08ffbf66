"""Queries that backfill a streaming job from stored tables and return its output after the final batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pickwise.concurrency import run_concurrently
from pickwise.operators.accounts import get_handle_owners
from pickwise.plans.datasets import Datasets
from pickwise.sources import files
from pickwise.sources.scratch import materialize
from pickwise.streaming.backfill import backfill
from pickwise.streaming.base import StreamJob
from pickwise.streaming.dump import DumpIntake, LiveMeta
from pickwise.streaming.lookups import LookupFollowups, LookupService, prepare_answers
from pickwise.streaming.matches import DailyPicks, LiveProfiles, PlaySessions


def stream_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the meta table incrementally as dump lines arrive.

    Once all lines are processed, the result equals that of a batch build.
    """
    return _run_backfill("meta", spark, data_dir)


def stream_dump_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming dump lines and upsert them into a table with one document per match.

    Keeps the duplicate with the latest landing time, regardless of arrival order. Rejected lines are quarantined once.
    """
    documents_df = _run_backfill("dump-intake", spark, data_dir)
    return documents_df.select(
        "match_id", "line_id", "match_ts", "picks", "copies", "first_landed"
    )


def stream_daily_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count picks and wins per champion and day, handling late and duplicate match documents.

    Each match is counted once, on the day it was played. Matches without a timestamp are dropped.
    """
    return _run_backfill("daily-picks", spark, data_dir)


def stream_player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each player's profile from their most recent matches as match documents arrive.

    Recency is based on event time, so a late document may have no effect.
    """
    return _run_backfill("player-profiles", spark, data_dir)


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incoming matches into play sessions, which are natural points to refresh a player's report.

    A gap of more than 90 minutes between match starts ends a session. A late match can merge two sessions.
    """
    return _run_backfill("play-sessions", spark, data_dir)


def stream_serve_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each incoming request exactly once from precomputed recommendations.

    Failed requests also get a response: 'bad_handle', 'unknown_account', 'no_history' or 'no_candidates'.
    """
    return _run_backfill("serve-lookups", spark, data_dir)


def stream_lookup_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the request and match streams to find what players picked within an hour of a request.

    Returns one row per request and match, regardless of which arrives first.
    """
    return _run_backfill("lookup-followups", spark, data_dir)


def _run_backfill(job: str, spark: SparkSession, data_dir: str) -> DataFrame:
    data = Datasets(spark, data_dir)
    return backfill(STREAM_JOBS[job](data, data.output(job)), data_dir)


def _owners(data: Datasets) -> DataFrame:
    return materialize(get_handle_owners(data.read("accounts")), "owners")


def _create_live_profiles(data: Datasets, folder: str) -> LiveProfiles:
    return LiveProfiles(
        data.spark, folder, data.read("champions"), data.settings.history_length
    )


def _create_lookup_service(data: Datasets, folder: str) -> LookupService:
    owners_df, (profiles_df, offers_df) = run_concurrently(
        data.spark, lambda: _owners(data), data.recommender_inputs
    )
    responses_df = prepare_answers(
        owners_df, profiles_df, data.ranking().recommend(profiles_df, offers_df)
    )
    return LookupService(
        data.spark, folder, files.write_parquet(responses_df, f"{folder}/prepared")
    )


# Streaming job factories by name. Each takes the datasets holding its static tables and its own output directory.
STREAM_JOBS: dict[str, Callable[[Datasets, str], StreamJob]] = {
    "meta": lambda data, folder: LiveMeta(data.spark, folder, data.settings.min_games),
    "dump-intake": lambda data, folder: DumpIntake(data.spark, folder),
    "daily-picks": lambda data, folder: DailyPicks(data.spark, folder),
    "player-profiles": _create_live_profiles,
    "play-sessions": lambda data, folder: PlaySessions(data.spark, folder),
    "serve-lookups": _create_lookup_service,
    "lookup-followups": lambda data, folder: LookupFollowups(
        data.spark, folder, _owners(data)
    ),
}
