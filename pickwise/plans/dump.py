"""Queries on the raw match dump and the champion meta built from it."""

from pyspark.sql import DataFrame, SparkSession

from pickwise.concurrency import run_concurrently
from pickwise.jobs import builds
from pickwise.jobs.stores import MatchStore, MetaStore
from pickwise.operators import dump, meta
from pickwise.plans.datasets import Datasets
from pickwise.sources import files
from pickwise.sources.scratch import materialize


def build_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the recommender's meta: win rate and pick count per champion and role with enough games.

    All parsable lines are counted, including duplicates. The role comes from the dump's individual position,
    and a pick with an unknown result counts as a loss.
    """
    data = Datasets(spark, data_dir)
    return builds.publish_meta(spark, data.path("match_lines"), data.output("meta"))


def ingest_dump_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump into a typed table with one row per pick.

    Downstream jobs can read this table instead of parsing JSON. Picks are keyed by line and seat, and values
    of the wrong type become null.
    """
    data = Datasets(spark, data_dir)
    return builds.publish_dump_picks(
        spark, data.path("match_lines"), data.output("dump-picks")
    )


def quarantine_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine dump lines that fail validation and return them with the rejection reason.

    The reasons are 'blank', 'malformed', 'no_picks', 'no_match_id' and 'no_time'. Accepted lines are written
    to a separate table.
    """
    data = Datasets(spark, data_dir)
    rejected_df = builds.triage_dump(
        data.read("match_lines"), data.output("triaged-lines")
    )
    return rejected_df.select("line_id", "collector", "reason")


def collector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered, rejected, duplicate and late lines per collector.

    A duplicate is an accepted line whose match was already delivered by any collector. A line is late if it
    arrived more than a day after its match started.
    """
    return dump.collector_health(
        dump.parse_lines(Datasets(spark, data_dir).read("match_lines"), ["win"])
    )


def merge_dump_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dump into the match store and return every stored match with its merge action.

    The action is 'inserted' for a new match, 'repaired' if the stored document had no picks, and 'kept'
    otherwise.
    """
    data = Datasets(spark, data_dir)
    store = MatchStore(spark, data.output("match-store"))
    _, parsed_df = run_concurrently(
        spark,
        lambda: store.load("fetched", data.read("matches")),
        lambda: dump.materialize_parsed_lines(data.read("match_lines")),
    )
    changes_df = store.merge_dump("dump", parsed_df)
    merged_df = (
        store.read().join(changes_df, "match_id", "left").fillna({"action": "kept"})
    )
    return merged_df.select(
        "match_id", "action", "line_id", "match_ts", "picks", "winners"
    )


def meta_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the meta deduplicated by match, alongside raw counts that include duplicate and rejected lines.

    The last accepted line to arrive is kept for each match. The minimum-games threshold applies to the
    deduplicated counts.
    """
    data = Datasets(spark, data_dir)
    return files.write_parquet(
        meta.build_deduplicated_meta(data.read("match_lines")), data.output("meta")
    )


def meta_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each monthly delivery into the stored counts and return the meta published after each merge.

    Returns one row per month, champion and role that meets the minimum-games threshold as of that month. The
    final month matches a full rebuild.
    """
    data = Datasets(spark, data_dir)
    store = MetaStore(spark, data.output("meta-store"))
    store.apply_deliveries(data.read("match_lines"))
    return store.read_published()


def meta_by_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a separate meta for each patch, partitioned by patch.

    Groups with too few games are kept with `supported` set to false, because most groups in a new patch are
    small.
    """
    data = Datasets(spark, data_dir)
    return builds.publish_patch_meta(
        data.read("match_lines"), data.output("patch-meta")
    )


def patch_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's change in win rate and pick share between patches, with its significance.

    Patches are ordered numerically. Only champion and role pairs present in both patches are returned.
    """
    lines_df = Datasets(spark, data_dir).read("match_lines")
    return meta.patch_shifts(
        materialize(meta.build_meta_by_patch(lines_df), "patch-meta")
    )


def tier_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank champions per role by a conservative win rate, as the fallback for players without a history.

    Uses the lower bound of the Wilson interval, so a high win rate over a small sample ranks low.
    """
    return meta.tier_list(
        meta.build_meta(Datasets(spark, data_dir).read("match_lines"))
    )


def meta_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed win rate for every champion and role, including noisy groups below the threshold.

    Each rate is shrunk towards its role's win rate. `trust` rises from 0 towards 1 as the sample grows.
    """
    return meta.build_smoothed_meta(
        meta.count_picks_from_lines(Datasets(spark, data_dir).read("match_lines"))
    )


def sampled_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the meta from a deterministic 10% sample of the lines.

    Lines are sampled by id before parsing. No minimum-games threshold is applied.
    """
    return meta.build_sampled_meta(Datasets(spark, data_dir).read("match_lines"))
