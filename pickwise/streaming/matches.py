"""Streaming jobs over match documents and the match index."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pickwise.operators import history, sessions
from pickwise.operators.joins import prefilter
from pickwise.operators.meta import add_counts, count_picks
from pickwise.operators.picks import explode_picks
from pickwise.operators.profiles import build_profiles
from pickwise.rules import FEATURES, HISTORY_LENGTH, PERFORMANCE_COUNTERS
from pickwise.sources import schemas
from pickwise.sources.merge_table import KeyedTable, MergeTable
from pickwise.streaming.arrivals import ArrivalLog
from pickwise.streaming.base import StreamJob


class DailyPicks(StreamJob):
    """Count games and wins per champion and match date. Each match counts once, however late it arrives."""

    inputs = ("matches",)
    pick_columns = ("champion", "win")

    _COUNTS = "day date, champion string, games bigint, wins bigint"
    _KEY = ("day", "champion")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        table = MergeTable(
            spark, f"{folder}/counts", self._COUNTS, partial(add_counts, keys=self._KEY)
        )
        super().__init__(spark, folder, table)
        schema = schemas.match_schema(self.pick_columns)
        self._matches = ArrivalLog(
            spark, f"{folder}/matches", schema, ["match_id"], "match_ts"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        new_matches = self._matches.admit(batch_df, batch_id).rows
        picks = explode_picks(new_matches.selectExpr("date(match_ts) AS day", "info"))
        self.table.apply(str(batch_id), count_picks(picks, *self._KEY))


class LiveProfiles(StreamJob):
    """Maintain each player's profile over their most recent matches, by event time rather than arrival time.

    Recent matches are stored in a table instead of per-player streaming state, because a batch can be truncated
    to the history length before the shuffle, whereas state would receive every match played by bot accounts.
    """

    inputs = ("matches",)
    pick_columns = history.SOURCE_COLUMNS

    _SLOTS = (
        "player_id string, match_id string, match_ts timestamp_ntz, is_usable boolean, "
        "champion string, role string, kills int, assists int, vision int"
    )
    _PROFILES = (
        "player_id string, games bigint, main_role string, attack double, defense double, magic double, "
        "difficulty double, kills double, assists double, vision double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        champions: DataFrame,
        length: int = HISTORY_LENGTH,
    ) -> None:
        table = KeyedTable(spark, f"{folder}/profiles", self._PROFILES, ["player_id"])
        super().__init__(spark, folder, table)
        self._slots = MergeTable(
            spark, f"{folder}/slots", self._SLOTS, self._merge_slots
        )
        self._champions = champions
        self._length = length

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_key = str(batch_id)
        new_slots = history.select_recent_matches(
            history.build_slots_from_matches(batch_df), self._length
        )
        new_slots = new_slots.selectExpr("*", f"{history.IS_USABLE} AS is_usable")
        self._slots.apply(batch_key, new_slots.select(*self._slots.read().columns))
        new_slots = self._slots.changes(batch_key)
        player_ids = new_slots.select("player_id").distinct()
        slots = self._slots.read(keep=lambda df: prefilter(df, new_slots, "player_id"))
        profiles = build_profiles(slots.filter("is_usable"), self._champions)
        # Invalid matches can evict a player's last valid match, in which case the profile is deleted.
        columns = [
            "games",
            "roles[0] AS main_role",
            *FEATURES,
            *PERFORMANCE_COUNTERS,
            "games IS NULL AS deleted",
        ]
        self.table.apply(
            batch_key,
            player_ids.join(profiles, "player_id", "left").selectExpr(
                "player_id", *columns
            ),
        )

    def _merge_slots(self, slots: DataFrame) -> DataFrame:
        return history.select_recent_matches(slots, self._length).drop("recency")


class PlaySessions(StreamJob):
    """Sessionize each player's matches. A late match can extend a stored session or merge two sessions."""

    inputs = ("match_index",)

    _SESSIONS = "player_id string, session_start timestamp_ntz, session_end timestamp_ntz, games bigint"

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = sessions.SESSION_GAP
    ) -> None:
        table = KeyedTable(
            spark, f"{folder}/sessions", self._SESSIONS, ["player_id", "session_start"]
        )
        super().__init__(spark, folder, table)
        schema = schemas.input_schema("match_index")
        self._index = ArrivalLog(
            spark, f"{folder}/index", schema, ["player_id", "match_id"], "match_ts"
        )
        self._gap = gap

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        new_matches = self._index.admit(batch_df, batch_id).rows
        adjacent_sessions = self.table.read(
            keep=lambda df: sessions.find_adjacent_sessions(df, new_matches, self._gap)
        )
        self.table.apply(
            str(batch_id),
            sessions.compute_session_changes(adjacent_sessions, new_matches, self._gap),
        )
