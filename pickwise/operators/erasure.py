"""Player data erasure: delete the players' own rows and redact their participant entries in shared matches."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    lit,
    transform,
    when,
)

from pickwise.functions.redaction import redact_players
from pickwise.operators import accounts, dump
from pickwise.operators.joins import is_broadcastable, join_lookup
from pickwise.sources.schemas import DUMP_FIELDS, DocumentFields
from pickwise.sources.scratch import materialize


class Erased(NamedTuple):
    """A table after erasure, and the `count` of deleted rows or redacted participant entries per `player_id`."""

    rows: DataFrame
    counts: DataFrame


class PlayerEraser:
    """Erases the players listed in a materialized table of distinct `player_id`s, which may be of any size.

    Duplicate rows are not deduplicated, and each one is counted. Unknown columns and fields are preserved.
    """

    def __init__(self, players: DataFrame) -> None:
        self._players = players.select("player_id")
        self._few = is_broadcastable(self._players)

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `player_id` is to be erased."""
        return join_lookup(df, self._players, ["player_id"], "left_semi", self._few)

    def own_rows(self, df: DataFrame) -> Erased:
        """Delete the rows whose `player_id` is to be erased."""
        retained = join_lookup(df, self._players, ["player_id"], "left_anti", self._few)
        return Erased(
            retained.select(*df.columns),
            self.among(df.select("player_id")).groupBy("player_id").count(),
        )

    def lookups(self, lookups: DataFrame, account_log: DataFrame) -> Erased:
        """Delete the requests for every handle whose latest owner is an erased player."""
        handles = materialize(
            self.among(accounts.get_handle_owners(account_log)), "erased-handles"
        )
        can_broadcast = is_broadcastable(handles)
        retained = join_lookup(
            lookups, handles.select("handle"), ["handle"], "left_anti", can_broadcast
        )
        deleted = join_lookup(
            lookups.select("handle"), handles, ["handle"], small=can_broadcast
        )
        return Erased(
            retained.select(*lookups.columns), deleted.groupBy("player_id").count()
        )

    def matches(self, matches: DataFrame) -> Erased:
        """Null out the ID and name in each participant entry of an erased player."""

        def redact(participant: Column) -> Column:
            null_string = lit(None).cast("string")
            anonymized = participant.withField("puuid", null_string).withField(
                "gameName", null_string
            )
            return when(
                array_contains("erased_players", participant["puuid"]), anonymized
            ).otherwise(participant)

        edits, counts = self._seats(
            matches.selectExpr("match_id", "info.participants.puuid AS players"),
            "match_id",
        )
        info = col("info").withField(
            "participants", transform("info.participants", redact)
        )
        redacted = join_lookup(
            matches, materialize(edits, "match-edits"), ["match_id"], "left"
        ).withColumn("info", info)
        return Erased(redacted.select(*matches.columns), counts)

    def lines(self, lines: DataFrame, fields: DocumentFields = DUMP_FIELDS) -> Erased:
        """Redact erased players in dump lines. Malformed lines are dropped, since their player IDs are unknown."""
        parsed = dump.parse_lines(lines, ["player_id"], fields).selectExpr(
            "line_id",
            "info.participants.puuid AS players",
            "reason <=> 'malformed' AS is_malformed",
        )
        parsed = materialize(parsed, "line-players")
        edits, counts = self._seats(parsed, "line_id")
        edits = edits.unionByName(
            parsed.filter("is_malformed").drop("players"), allowMissingColumns=True
        )
        redacted = (
            join_lookup(lines, materialize(edits, "line-edits"), ["line_id"], "left")
            .filter("is_malformed IS NULL")
            .withColumn(
                "line", redact_players(col("line"), col("erased_players"), fields.name)
            )
        )
        return Erased(redacted.select(*lines.columns), counts)

    def _seats(self, documents: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Return the `erased_players` of each affected document, and the participant entry count per erased player."""
        participants = self.among(
            documents.selectExpr(key, "explode(players) AS player_id")
        )
        participants = materialize(
            participants.groupBy(key, "player_id").count(), "erased-seats"
        )
        return (
            participants.groupBy(key).agg(
                collect_list("player_id").alias("erased_players")
            ),
            participants.groupBy("player_id").agg(F.sum("count").alias("count")),
        )
