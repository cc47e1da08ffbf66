"""Publish copies of the raw tables with the personal data of closed accounts erased."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from pickwise.concurrency import run_concurrently
from pickwise.operators import accounts, dump
from pickwise.operators.erasure import PlayerEraser
from pickwise.settings import DEFAULTS, Settings
from pickwise.sources import files
from pickwise.sources.folders import Folder
from pickwise.sources.scratch import materialize
from pickwise.sources.tables import Tables

# Maps each table with personal data to the receipt column that counts the records erased from it.
RECEIPT_COLUMNS = {
    "accounts": "account_rows",
    "match_index": "index_rows",
    "lookups": "lookup_rows",
    "matches": "store_picks",
    "match_lines": "dump_picks",
}


class IncompleteErasureError(RuntimeError):
    """Raised when a published table still contains the id of a player who should have been erased."""


def erase_closed_accounts(
    tables: Tables, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and verify cleaned copies of the five tables with personal data. The originals are not modified.

    Returns the receipt: per closed account, `closed_at` and the number of rows deleted and participants redacted.
    The receipt contains the erased ids, so it is not stored with the copies.
    """
    spark = tables.spark
    cleaned_tables = Tables(tables.spark, output)
    if (
        Folder(spark, cleaned_tables.folder).address()
        == Folder(spark, tables.folder).address()
    ):
        raise ValueError("The cleaned tables need a folder of their own")
    account_log = tables.read("accounts")
    closed_accounts = materialize(
        accounts.find_closed_accounts(account_log), "closed-accounts"
    )
    eraser = PlayerEraser(closed_accounts)
    cleaners = {
        "accounts": eraser.own_rows,
        "match_index": eraser.own_rows,
        "lookups": partial(eraser.lookups, account_log=account_log),
        "matches": eraser.matches,
        "match_lines": partial(eraser.lines, fields=settings.document_fields),
    }

    def publish_table(name: str) -> DataFrame:
        # Read with the stored schema, since the declared schema would drop any undeclared columns.
        cleaned_df, counts = cleaners[name](spark.read.parquet(tables.path(name)))
        files.write_parquet(cleaned_df, cleaned_tables.path(name))
        return counts.withColumnRenamed("count", RECEIPT_COLUMNS[name])

    counts = run_concurrently(
        spark, *[partial(publish_table, name) for name in RECEIPT_COLUMNS]
    )
    verify_erasure(cleaned_tables, eraser)
    totals = [
        coalesce(F.sum(column), lit(0)).alias(column)
        for column in RECEIPT_COLUMNS.values()
    ]
    entries = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        counts,
        closed_accounts,
    )
    return entries.groupBy("player_id").agg(
        F.max("closed_at").alias("closed_at"), *totals
    )


def verify_erasure(tables: Tables, eraser: PlayerEraser) -> None:
    """Reread all stored player ids and raise `IncompleteErasureError` listing any tables with erased ids."""
    player_id_sql = "explode(info.participants.puuid) AS player_id"
    ids_by_table = {
        "accounts": tables.read("accounts").select("player_id"),
        "match_index": tables.read("match_index").select("player_id"),
        "matches": tables.matches("player_id").selectExpr(player_id_sql),
        "match_lines": dump.parse_lines(
            tables.read("match_lines"), ["player_id"]
        ).selectExpr(player_id_sql),
    }

    def count_remaining(name: str) -> int:
        return eraser.among(ids_by_table[name]).count()

    counts = run_concurrently(
        tables.spark, *[partial(count_remaining, name) for name in ids_by_table]
    )
    if leaks := [
        f"{count} in {name}" for name, count in zip(ids_by_table, counts) if count
    ]:
        raise IncompleteErasureError(
            f"Erased ids remain below {tables.folder}: {', '.join(leaks)}"
        )
