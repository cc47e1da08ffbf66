"""CLI commands. Each takes the SparkSession, then its paths, then any options."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from pickwise.jobs import builds, erasure, file_reports
from pickwise.jobs.refresh import RefreshJob
from pickwise.jobs.requests import (
    RequestBatch,
    StoreBackedRequest,
    StoreBackedRequestBatch,
    create_single_lookup,
)
from pickwise.jobs.serving import ServingStores
from pickwise.jobs.stores import (
    AccountStore,
    HistoryStore,
    MatchStore,
    MetaStore,
    ServingTable,
)
from pickwise.models.score_weights import load_weights
from pickwise.operators.dump import materialize_parsed_lines
from pickwise.plans.datasets import Datasets
from pickwise.plans.index import get_named_queries
from pickwise.plans.models import TRAINERS
from pickwise.plans.streams import STREAM_JOBS
from pickwise.rules import ASSET_BASE_URL, ASSET_VERSION, CUTOFF, MIN_GAMES
from pickwise.settings import DEFAULTS, Settings
from pickwise.sources import files


def refresh(
    spark: SparkSession, data: str, output: str, *, settings: Settings = DEFAULTS
) -> None:
    """Run every build from the raw tables to the published reports, resuming an interrupted run."""
    RefreshJob(spark, data, output, settings).run().show()


def meta(
    spark: SparkSession,
    dump: str,
    output: str,
    *,
    min_games: int = MIN_GAMES,
    from_picks: bool = False,
) -> None:
    """Build the meta table from JSON Lines files or a .parquet landing table.

    With --from-picks, the input is the table written by the 'picks' command.
    """
    (builds.publish_meta_of_picks if from_picks else builds.publish_meta)(
        spark, dump, output, min_games
    )


def patch_meta(spark: SparkSession, dump: str, output: str, *, patch: str = "") -> None:
    """Build the meta table for every patch, or overwrite only the given patch's partition."""
    builds.publish_patch_meta(builds.read_dump(spark, dump), output, patch or None)


def picks(spark: SparkSession, dump: str, output: str) -> None:
    """Parse the dump into a typed table of picks."""
    builds.publish_dump_picks(spark, dump, output)


def triage(spark: SparkSession, dump: str, output: str) -> None:
    """Split dump lines into an accepted and a quarantined table."""
    builds.triage_dump(builds.read_dump(spark, dump), output).groupBy(
        "reason"
    ).count().show()


def check(spark: SparkSession, data: str, output: str) -> None:
    """Validate all table schemas and write every match that violates the recommender's data quality rules."""
    tables = Datasets(spark, data)
    tables.check_schemas()
    builds.publish_violations(tables.matches(), tables.read("champions"), output).show()


def history(
    spark: SparkSession,
    data: str,
    output: str,
    *,
    requested: bool = False,
    settings: Settings = DEFAULTS,
) -> None:
    """Write player histories as CSV, along with a table of skipped matches.

    With --requested, include only the players requested in the lookups table.
    """
    tables = Datasets(spark, data, settings=settings)
    if requested:
        RequestBatch(tables.read("lookups"), tables, settings).publish_history(output)
    else:
        builds.write_history(
            tables.slots(), f"{output}/history", f"{output}/skipped_matches"
        )


def catalog(
    spark: SparkSession,
    data: str,
    output: str,
    *,
    versions: str = "",
    documents: str = "",
    lanes: str = "",
) -> None:
    """Write the latest catalog as CSV.

    Each option is a path to downloaded or hand-written JSON to read instead of the corresponding table.
    """
    tables = Datasets(spark, data)
    builds.publish_catalog(
        (
            files.read_catalog_versions(spark, versions)
            if versions
            else tables.read("catalog_versions")
        ),
        (
            files.read_catalog_documents(spark, documents)
            if documents
            else tables.read("catalog_docs")
        ),
        files.read_lane_rules(spark, lanes) if lanes else tables.read("lane_rules"),
        output,
    )


def assets(
    spark: SparkSession,
    data: str,
    output: str,
    *,
    version: str = ASSET_VERSION,
    base_url: str = ASSET_BASE_URL,
    documents: str = "",
) -> None:
    """Write the image URLs of one catalog version as a JSON object.

    --documents is that version's downloaded file, or a directory of downloads, to read instead of the table.
    """
    tables = Datasets(spark, data)
    docs = (
        files.read_catalog_documents(spark, documents, version)
        if documents
        else tables.read("catalog_docs")
    )
    builds.publish_assets(docs, output, version, base_url)


def recommend(
    spark: SparkSession,
    history_csv: str,
    catalog_csv: str,
    meta_table: str,
    output: str,
    *,
    player_files: bool = False,
    distinct_champions: bool = False,
    learned_weights: str = "",
    settings: Settings = DEFAULTS,
) -> None:
    """Recommend champions to every player in a published history.

    With --player-files, each CSV file is the history of one player. --learned-weights takes the 'model'
    directory written by 'train score-weights'.
    """
    if distinct_champions:
        settings = replace(settings, distinct_champions=True)
    if learned_weights:
        settings = replace(settings, weights=load_weights(spark, learned_weights))
    history_df = (files.read_player_files if player_files else files.read_history_csv)(
        spark, history_csv
    )
    files.write_parquet(
        builds.recommend_from_files(history_df, catalog_csv, meta_table, settings),
        output,
    )


def report(
    spark: SparkSession,
    data: str,
    meta_table: str,
    asset_file: str,
    output: str,
    *,
    handle: str = "",
    stores: str = "",
    history_csv: str = "",
    catalog_csv: str = "",
    settings: Settings = DEFAULTS,
) -> None:
    """Write JSON reports for the lookups table or a single Name#TAG handle.

    --stores serves from the directory maintained by update-stores, without reading any matches; a single handle
    reads only one partition of it. --history-csv and --catalog-csv also replace the corresponding tables.
    """
    if stores and history_csv:
        raise SystemExit("Give only one of --stores and --history-csv")
    tables = Datasets(spark, data)
    champions = files.read_catalog_csv(spark, catalog_csv) if catalog_csv else None
    if stores and handle:
        requests = StoreBackedRequest(handle, stores, tables, settings, champions)
    elif stores:
        requests = StoreBackedRequestBatch(
            tables.read("lookups"), stores, tables, settings, champions
        )
    else:
        lookups = (
            create_single_lookup(spark, handle) if handle else tables.read("lookups")
        )
        requests = RequestBatch(lookups, tables, settings, champions)
    profiles = requests.profiles(
        files.read_history_csv(spark, history_csv) if history_csv else None
    )
    requests.publish_reports(profiles, meta_table, asset_file, output)


def report_files(
    spark: SparkSession,
    documents: str,
    catalog_csv: str,
    catalog_file: str,
    output: str,
    *,
    settings: Settings = DEFAULTS,
) -> None:
    """Build a report for every player from raw match JSON Lines, a catalog CSV and a downloaded catalog file."""
    file_reports.publish_reports_from_files(
        spark, documents, catalog_csv, catalog_file, output, settings
    )


def report_players(
    spark: SparkSession,
    history_csv: str,
    catalog_csv: str,
    meta_table: str,
    asset_file: str,
    output: str,
    *,
    settings: Settings = DEFAULTS,
) -> None:
    """Write a JSON report for every player in a published history (only the last stage of report-files)."""
    file_reports.publish_player_reports(
        spark, history_csv, catalog_csv, meta_table, asset_file, output, settings
    )


def erase(
    spark: SparkSession,
    data: str,
    output: str,
    *,
    receipt: str = "",
    settings: Settings = DEFAULTS,
) -> None:
    """Publish copies of the tables with the ids and names of closed accounts removed.

    --receipt records what was removed for each account. It contains their ids, so store it apart from the copies.
    """
    receipt_df = erasure.erase_closed_accounts(Datasets(spark, data), output, settings)
    if receipt:
        files.write_parquet(receipt_df, receipt)


def update_stores(
    spark: SparkSession,
    data: str,
    stores: str,
    batch: str,
    *,
    settings: Settings = DEFAULTS,
) -> None:
    """Merge one batch into the match, account and history stores, and publish the meta table alongside them."""
    ServingStores(spark, stores, settings).update(batch, Datasets(spark, data))


def update_meta(spark: SparkSession, dump: str, store: str) -> None:
    """Merge unprocessed dump lines into the store's counts and publish the meta table.

    Raw files have no stable line ids. Each file is tracked by name and timestamp, and must not change once landed.
    """
    key_columns = (
        ["line_id"] if builds.is_landing_table(dump) else ["collector", "landed_at"]
    )
    MetaStore(spark, store).apply_deliveries(builds.read_dump(spark, dump), key_columns)


def import_matches(
    spark: SparkSession,
    documents: str,
    data: str,
    *,
    whole_files: bool = False,
    settings: Settings = DEFAULTS,
) -> None:
    """Import the service's raw JSON match documents into the matches and match_index tables.

    Expects one document per line, or per file with --whole-files. The document_fields setting gives the field names.
    """
    lines = files.read_json_lines(spark, documents, whole_files)
    builds.import_matches(lines, Datasets(spark, data), settings).groupBy(
        "reason"
    ).count().show()


def load_matches(spark: SparkSession, data: str, store: str, batch: str) -> None:
    """Load a batch of fetched documents into a match store."""
    MatchStore(spark, store).load(batch, Datasets(spark, data).matches())


def bucket_matches(
    spark: SparkSession, data: str, store: str, *, buckets: int = 4_096
) -> None:
    """Append fetched documents to a bucketed table, so that history builds do not shuffle them.

    Point the bucketed_matches setting at the table's directory to use it.
    """
    builds.write_bucketed_matches(Datasets(spark, data).matches(), store, buckets)


def merge_dump(
    spark: SparkSession,
    dump: str,
    store: str,
    batch: str,
    *,
    settings: Settings = DEFAULTS,
) -> None:
    """Upsert a batch of dump lines into a match store.

    Point the match_store setting at the store's directory to build histories from it.
    """
    parsed = materialize_parsed_lines(
        builds.read_dump(spark, dump), fields=settings.document_fields
    )
    MatchStore(spark, store).merge_dump(batch, parsed)


def update_accounts(spark: SparkSession, data: str, store: str, batch: str) -> None:
    """Upsert a batch of the account log and publish the open accounts."""
    AccountStore(spark, store).upsert(batch, Datasets(spark, data).read("accounts"))


def update_history(
    spark: SparkSession,
    data: str,
    store: str,
    batch: str,
    *,
    settings: Settings = DEFAULTS,
) -> None:
    """Merge a batch of newly indexed matches into the history store."""
    tables = Datasets(spark, data, settings=settings)
    history_store = HistoryStore(spark, store, settings.history_length)
    history_store.update(batch, tables.read("match_index"), tables.history_matches())


def update_recommendations(
    spark: SparkSession,
    data: str,
    store: str,
    batch: str,
    *,
    settings: Settings = DEFAULTS,
) -> None:
    """Refresh a serving table with all players' current recommendations and write the rank change feed."""
    tables = Datasets(spark, data, settings=settings)
    serving_table = ServingTable(spark, store)
    profiles, candidates = tables.recommender_inputs()
    serving_table.replace(batch, tables.ranking().recommend(profiles, candidates))
    serving_table.publish_feed(batch, profiles)


def stream(
    spark: SparkSession,
    job: str,
    data: str,
    output: str,
    *,
    every: str = "",
    settings: Settings = DEFAULTS,
) -> None:
    """Run or resume a streaming job over the table directories: once, or continuously with --every '1 hour'."""
    trigger = {"processingTime": every} if every else {}
    tables = Datasets(spark, data, settings=settings)
    _get_option(STREAM_JOBS, job)(tables, output).follow(
        data, **trigger
    ).awaitTermination()


def train(
    spark: SparkSession,
    model: str,
    data: str,
    output: str,
    *,
    before: datetime = CUTOFF,
    settings: Settings = DEFAULTS,
) -> None:
    """Fit a model on the data before a UTC cutoff; save the model to 'model' and its output to 'results'."""
    results = _get_option(TRAINERS, model)(
        Datasets(spark, data, before, settings), f"{output}/model"
    )
    files.write_parquet(results, f"{output}/results")


def query(spark: SparkSession, name: str, data: str, *, output: str = "") -> None:
    """Run a named query, and show its first rows or write the full result as Parquet."""
    result = _get_option(get_named_queries(), name)(spark, data)
    if output:
        files.write_parquet(result, output)
    else:
        result.show(truncate=False)


COMMANDS = (
    refresh,
    meta,
    patch_meta,
    picks,
    triage,
    check,
    history,
    catalog,
    assets,
    recommend,
    report,
    report_files,
    report_players,
    erase,
    update_stores,
    update_meta,
    import_matches,
    load_matches,
    bucket_matches,
    merge_dump,
    update_accounts,
    update_history,
    update_recommendations,
    stream,
    train,
    query,
)


def _get_option(options: dict[str, Callable], name: str) -> Callable:
    if name not in options:
        raise SystemExit(f"Unknown name {name!r}. Choose from: {', '.join(options)}")
    return options[name]
