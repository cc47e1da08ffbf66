"""Persistent tables that are updated incrementally instead of being rebuilt.

Updates are idempotent by batch name. Batches that were already applied are skipped, so an interrupted job can
safely be rerun from its first batch.
"""

from collections.abc import Sequence
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, dense_rank, expr, lit, struct, to_json

from pickwise.concurrency import run_concurrently
from pickwise.functions.times import timestamp_literal
from pickwise.operators import accounts, dump, history, meta
from pickwise.operators.joins import join_lookup, prefilter, prefilter_complement
from pickwise.operators.picks import PICK_COUNT, WINNER_COUNT, distinct_matches
from pickwise.operators.relational import find_duplicate_keys
from pickwise.rules import HISTORY_LENGTH, MIN_GAMES
from pickwise.sources import files, schemas
from pickwise.sources.merge_table import KeyedTable, MergeTable, Transform
from pickwise.sources.scratch import materialize


class MetaStore:
    """Stores monthly pick counts for all champions and roles, regardless of `min_games`, and monthly meta snapshots.

    Each batch of counts has a ledger of its source lines. A month can therefore arrive in any number of parts,
    in any order, and redelivered lines are not double-counted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_games: int = MIN_GAMES
    ) -> None:
        self._spark = spark
        self._published = f"{folder}/published"
        self._ledgers = f"{folder}/ledgers"
        self._min_games = min_games
        merge = partial(meta.add_counts, keys=("month", "champion", "role"))
        self._counts = MergeTable(
            spark, f"{folder}/counts", f"month date, {schemas.PICK_COUNTS}", merge
        )

    def apply_deliveries(
        self, lines: DataFrame, key_columns: Sequence[str] = ("line_id",)
    ) -> None:
        """Apply new lines as one batch per calendar month of `landed_at`, oldest first.

        A line is skipped if one with the same month and `key_columns` was already applied. For months without
        new lines, only those columns are read. New lines are parsed in a single pass.
        """
        key = to_json(
            struct(*key_columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        )
        lines = lines.withColumns(
            {"month": expr("trunc(date(landed_at), 'month')"), "line_key": key}
        )
        input_months = _collect_months(lines)
        prior_batches = [
            batch
            for batch in self._counts.batches()
            if _parse_batch_month(batch) in input_months
        ]
        ledger_paths = [f"{self._ledgers}/{batch}" for batch in prior_batches]
        applied = files.read_folders(
            self._spark, "month date, line_key string", ledger_paths
        )
        new_keys = materialize(
            lines.select(*applied.columns).join(applied, applied.columns, "left_anti"),
            "new-lines",
        )
        months = _collect_months(new_keys) if prior_batches else input_months
        late_months = sorted(set(months) & set(map(_parse_batch_month, prior_batches)))
        new_lines = lines.filter(
            _landed_in_months([month for month in months if month not in late_months])
        )
        if late_months:
            late_keys = new_keys.filter(col("month").isin(late_months)).distinct()
            new_lines = new_lines.unionByName(
                join_lookup(
                    lines.filter(_landed_in_months(late_months)),
                    late_keys,
                    late_keys.columns,
                )
            )
        counts = materialize(
            meta.count_picks_from_lines(new_lines, "month"), "monthly-counts"
        )
        for month in months:
            self._apply(
                month, *(df.filter(col("month") == month) for df in (counts, new_keys))
            )

    def read_published(self) -> DataFrame:
        """Read all published meta snapshots, identified by `batch_month`."""
        schema = f"{schemas.PICK_COUNTS}, win_rate double, batch_month date"
        partitions = [
            f"batch_month={_parse_batch_month(batch)}"
            for batch in self._counts.batches()
        ]
        published = files.read_partitions(
            self._spark, schema, self._published, partitions
        )
        return published.select(
            "batch_month", "champion", "role", "games", "wins", "win_rate"
        )

    def _apply(self, month: date, counts: DataFrame, ledger: DataFrame) -> None:
        """Apply one month's batch. Counts are committed last, so a retry only rewrites the ledger and snapshots."""
        batches = self._counts.batches()
        batch = f"{month}_{len(batches)}"
        all_counts = self._counts.read().unionByName(counts)
        affected_months = {
            month,
            *(other for other in map(_parse_batch_month, batches) if other > month),
        }
        run_concurrently(
            self._spark,
            lambda: files.write_parquet(ledger.distinct(), f"{self._ledgers}/{batch}"),
            *[
                partial(self._publish, all_counts, affected_month)
                for affected_month in affected_months
            ],
        )
        self._counts.apply(batch, counts)

    def _publish(self, counts: DataFrame, month: date) -> None:
        totals = meta.add_counts(counts.filter(col("month") <= month))
        snapshot = totals.filter(f"games > {self._min_games}").selectExpr(
            "*", "wins / games AS win_rate"
        )
        files.write_parquet(snapshot, f"{self._published}/batch_month={month}")


def _collect_months(df: DataFrame) -> list[date]:
    return sorted(month for (month,) in df.select("month").distinct().collect())


def _parse_batch_month(batch: str) -> date:
    return date.fromisoformat(batch.partition("_")[0])


def _landed_in_months(months: Sequence[date]) -> Column:
    """Build a filter for lines in the sorted `months`. The bounds on `landed_at` enable predicate pushdown."""
    if not months:
        return lit(False)
    first, last = (
        timestamp_literal(datetime.combine(month, time()))
        for month in (months[0], months[-1])
    )
    return col("landed_at").between(first, last + expr("INTERVAL 1 MONTH")) & col(
        "month"
    ).isin(months)


class MatchStore:
    """Stores one document per match. Dumps can insert missing matches and repair existing ones.

    The `picks` and `winners` counts are stored with each document, so a merge never reads existing document bodies.
    IDs are compared first, and only documents with duplicate IDs are shuffled for deduplication.
    """

    _SCHEMA = f"{schemas.INPUT_TABLES['matches']}, picks int, winners int, action string, line_id bigint"
    _DOCUMENT = (
        "match_id",
        "match_ts",
        "info",
        f"{PICK_COUNT} AS picks",
        f"{WINNER_COUNT} AS winners",
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.quarantine = MergeTable(
            spark, f"{folder}/quarantine", schemas.REJECTED_LINES
        )
        self._documents = KeyedTable(
            spark, f"{folder}/documents", self._SCHEMA, ["match_id"]
        )

    def load(self, batch: str, matches: DataFrame) -> None:
        """Upsert fetched documents by match ID. A failed fetch never overwrites a document that has picks."""
        fetched = self._arrivals(matches, distinct_matches).selectExpr(
            *self._DOCUMENT, "stored_picks"
        )
        upserts = fetched.filter("picks > 0 OR coalesce(stored_picks, 0) = 0")
        self._documents.apply(batch, upserts.drop("stored_picks"))

    def merge_dump(self, batch: str, parsed_lines: DataFrame) -> DataFrame:
        """Insert a dump's new matches, repair stored matches that have no picks, and quarantine rejected lines.

        `parsed_lines` comes from `materialize_parsed_lines`. Returns the `action` and `line_id` of each changed match.
        """
        action = "if(stored_picks IS NULL, 'inserted', 'repaired') AS action"
        changes = (
            self._arrivals(parsed_lines.filter("reason IS NULL"), dump.latest_copies)
            .filter("coalesce(stored_picks, 0) = 0")
            .selectExpr(*self._DOCUMENT, action, "line_id")
        )
        self.quarantine.apply(batch, dump.rejected_lines(parsed_lines))
        self._documents.apply(batch, changes)
        return self._documents.changes(batch).select("match_id", "action", "line_id")

    def read(self) -> DataFrame:
        """Read the current documents, with the columns of the `matches` table plus `picks` and `winners`."""
        return self._documents.read().drop("action", "line_id")

    def documents_of(self, index: DataFrame) -> DataFrame:
        """Return at least the documents referenced by a materialized `index`, flagging those `recovered` from a dump.

        Other documents are prefiltered on read, before the store's parts are merged.
        """
        filter_by_index = partial(prefilter, wanted=index, key="match_id")
        versions = self._documents.unmerged()
        duplicate_ids = find_duplicate_keys(versions, "match_id")
        latest = self._documents.read(
            keep=lambda df: filter_by_index(prefilter(df, duplicate_ids, "match_id"))
        )
        current = latest.union(
            filter_by_index(
                prefilter_complement(versions, duplicate_ids, "match_id")
            ).select(*latest.columns)
        )
        return current.selectExpr(
            "match_id", "match_ts", "info", "action IS NOT NULL AS recovered"
        )

    def changed_by(self, batch: str) -> DataFrame:
        """Return the `match_id` of each document inserted or updated by an applied batch."""
        return self._documents.changes(batch).select("match_id")

    def _arrivals(self, incoming: DataFrame, deduplicate: Transform) -> DataFrame:
        """Deduplicate incoming documents by match ID and add `stored_picks` from the existing document, if any."""
        stored_ids = self._documents.unmerged().selectExpr(
            "match_id", "false AS arrives"
        )
        conflict_ids = find_duplicate_keys(
            stored_ids.union(incoming.selectExpr("match_id", "true")),
            "match_id",
            "arrives",
        )
        filter_conflicts = partial(prefilter, wanted=conflict_ids, key="match_id")
        stored = self._documents.read(keep=filter_conflicts).selectExpr(
            "match_id", "picks AS stored_picks"
        )
        deduped = deduplicate(filter_conflicts(incoming)).join(
            stored, "match_id", "left"
        )
        return deduped.unionByName(
            prefilter_complement(incoming, conflict_ids, "match_id"),
            allowMissingColumns=True,
        )


class AccountStore:
    """Stores the latest record for each account and publishes a table of open accounts.

    Closed accounts are retained so that an older, late-arriving record cannot reopen them. Open accounts are also
    indexed by their current handle, so former handles and closed accounts do not resolve to a player.
    """

    _SCHEMA = f"{schemas.INPUT_TABLES['accounts']}, first_seen timestamp_ntz"
    _HOLDER = ("handle", "player_id")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._published = f"{folder}/open_accounts"
        self._answers = MergeTable(
            spark, f"{folder}/answers", self._SCHEMA, accounts.latest_answers
        )
        index_schema = "handle string, player_id string, seen_at timestamp_ntz"
        self._holders = KeyedTable(
            spark, f"{folder}/holders", index_schema, self._HOLDER, lookup_key="handle"
        )

    def upsert(self, batch: str, account_log: DataFrame) -> DataFrame:
        """Upsert account log records, which may arrive out of order, then publish and return the open accounts."""
        records = account_log.selectExpr("*", "seen_at AS first_seen")
        self._answers.apply(batch, accounts.latest_answers(records))
        return run_concurrently(
            account_log.sparkSession,
            lambda: files.write_parquet(
                accounts.filter_open_accounts(self._answers.read()), self._published
            ),
            lambda: self._holders.apply(
                batch, self._holder_changes(self._answers.changes(batch))
            ),
        )[0]

    def owners(self) -> DataFrame:
        """Map each current `handle` of an open account to its `player_id`, using the latest seen on conflict."""
        return accounts.get_latest_observations(self._holders.read()).drop("seen_at")

    def owner_of(self, handle: str) -> DataFrame:
        """Look up the `owners` row for a handle, if any, reading only that handle's partition."""
        return accounts.get_latest_observations(self._holders.lookup(handle)).drop(
            "seen_at"
        )

    def _holder_changes(self, updated_accounts: DataFrame) -> DataFrame:
        """Compute handle index changes for the updated accounts, marking handles they no longer own as `deleted`."""
        filter_updated = partial(prefilter, wanted=updated_accounts, key="player_id")
        indexed = self._holders.read(keep=filter_updated).withColumnRenamed(
            "seen_at", "indexed_at"
        )
        return (
            accounts.extract_handle_observations(
                self._answers.read(keep=filter_updated)
            )
            .join(indexed, list(self._HOLDER), "full")
            .filter("NOT seen_at <=> indexed_at")
            .selectExpr(*self._HOLDER, "seen_at", "seen_at IS NULL AS deleted")
        )


class HistoryStore:
    """Stores each player's most recent match slots, including skipped matches, which count towards the limit."""

    _SCHEMA = (
        "player_id string, match_id string, match_ts timestamp_ntz, seat int, skip_reason string, "
        "player_name string, champion string, role string, win boolean, kills int, deaths int, assists int, "
        "damage_dealt int, damage_taken int, gold int, vision int, recovered boolean"
    )

    def __init__(
        self, spark: SparkSession, folder: str, length: int = HISTORY_LENGTH
    ) -> None:
        self._length = length
        self._slots = KeyedTable(
            spark,
            folder,
            self._SCHEMA,
            ["player_id", "match_id"],
            lookup_key="player_id",
        )

    def update(self, batch: str, index: DataFrame, matches: DataFrame) -> DataFrame:
        """Ingest new match index entries and return the history rows whose `change` is 'added' or 'evicted'.

        The `recovered` flag is copied from `matches` if that column exists, and defaults to false otherwise.
        """
        if "recovered" not in matches.columns:
            matches = matches.withColumn("recovered", lit(False))
        if self._slots.batches():
            indexed_matches = prefilter(matches, index, "match_id")
            changes = self._changes(
                history.build_recent_slots(index, indexed_matches, self._length), index
            )
        else:
            changes = history.build_recent_slots(index, matches, self._length).select(
                *self._slots.read().columns
            )
        self._slots.apply(batch, changes)
        return history.to_history(
            self._slots.changes(batch), "if(deleted, 'evicted', 'added') AS change"
        )

    def read(self) -> DataFrame:
        """Read the current history of all players."""
        return history.to_history(self._slots.read())

    def histories_of(self, players: DataFrame, *extra_columns: str) -> DataFrame:
        """Read the current histories for a materialized table of players. May include a few other players."""
        slots = self._slots.read(
            keep=partial(prefilter, wanted=players, key="player_id")
        )
        return history.to_history(slots, *extra_columns)

    def history_of(self, player_id: str, *extra_columns: str) -> DataFrame:
        """Look up a player's current history, reading only that player's partition."""
        return history.to_history(self._slots.lookup(player_id), *extra_columns)

    def relisted(self, index: DataFrame, changed_ids: DataFrame) -> DataFrame:
        """Union `index` with the stored entries for changed matches, so that an update recomputes their slots."""
        if not self._slots.batches():
            return index
        stored = self._slots.read(
            keep=partial(prefilter, wanted=changed_ids, key="match_id")
        )
        return materialize(index.unionByName(stored.select(*index.columns)), "listings")

    def _changes(self, incoming: DataFrame, index: DataFrame) -> DataFrame:
        """Return the slots to upsert, plus evicted slots marked `deleted`. Only players in `index` are re-ranked."""
        stored = self._slots.read(keep=lambda df: prefilter(df, index, "player_id"))
        incoming = incoming.selectExpr(*stored.columns, "false AS is_stored")
        slots = stored.selectExpr("*", "true AS is_stored").union(incoming)
        window = Window.partitionBy("player_id").orderBy(*history.recency_order())
        # A re-indexed match ties with its stored slot in the window ordering. It overwrites that slot only if the
        # slot had no pick, or if a fetched document has replaced a recovered one.
        has_pick, was_recovered, is_fetched = (
            expr(f"bool_or(({condition}) IS TRUE)").over(window.rangeBetween(0, 0))
            for condition in (
                "is_stored AND seat >= 0",
                "is_stored AND recovered",
                "NOT (is_stored OR recovered)",
            )
        )
        keep_stored = has_pick & ~(was_recovered & is_fetched)
        exceeds_limit = dense_rank().over(window) > self._length
        return (
            slots.withColumns({"deleted": exceeds_limit, "is_settled": keep_stored})
            .filter("if(is_stored, deleted, NOT deleted AND NOT is_settled)")
            .drop("is_stored", "is_settled")
        )


class ServingTable:
    """Stores the published recommendations and a change feed of the rank changes from each refresh."""

    _SCHEMA = f"{schemas.RECOMMENDATIONS}, old_rank int"
    _KEY = ("player_id", "champion", "role")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._feed = f"{folder}/feed"
        self._rows = KeyedTable(spark, f"{folder}/rows", self._SCHEMA, self._KEY)

    def replace(self, batch: str, recommendations: DataFrame) -> None:
        """Replace the table contents with `recommendations`, writing only the inserts, updates and deletes."""
        values = struct("rank", "win_rate", "games", "score")
        old = self.read().select(*self._KEY, values.alias("old"))
        new = recommendations.select(*self._KEY, values.alias("new"))
        changes = (
            old.join(new, list(self._KEY), "full")
            .filter("NOT old <=> new")
            .selectExpr(
                *self._KEY, "new.*", "old.rank AS old_rank", "new IS NULL AS deleted"
            )
        )
        self._rows.apply(batch, changes)

    def publish_feed(self, batch: str, pools: DataFrame) -> DataFrame:
        """Write the rank changes of an applied batch. `now_played` flags champions in the player's pool."""
        change_type = "CASE WHEN old_rank IS NULL THEN 'added' WHEN deleted THEN 'dropped' ELSE 'moved' END"
        feed = (
            self._rows.changes(batch)
            .filter("NOT old_rank <=> rank")
            .join(pools.select("player_id", "pool"), "player_id", "left")
            .selectExpr(
                *self._KEY,
                f"{change_type} AS change",
                "old_rank",
                "rank AS new_rank",
                "array_contains(pool, champion) IS TRUE AS now_played",
            )
        )
        return files.write_parquet(feed, f"{self._feed}/batch={batch}")

    def read(self) -> DataFrame:
        """Read the current recommendations."""
        return self._rows.read().drop("old_rank")
