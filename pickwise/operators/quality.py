"""Data quality checks for the match store: invalid documents and documents that still need fetching."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr

from pickwise.operators.history import deduplicate_match_index, select_recent_matches
from pickwise.operators.picks import PICK_COUNT, WINNER_COUNT
from pickwise.operators.relational import exprs
from pickwise.operators.spelling import with_catalog_flag
from pickwise.rules import BOT, COUNTERS, HISTORY_LENGTH, TEAM_SIZE
from pickwise.sources.schemas import PARTICIPANT_FIELDS

_HAS_NULL_FIELD = " OR ".join(
    f"pick.{field.name} IS NULL" for field in PARTICIPANT_FIELDS.values()
)
_MIN_COUNTER = (
    f"least({', '.join(f'pick.{PARTICIPANT_FIELDS[name].name}' for name in COUNTERS)})"
)
_HUMAN_PLAYER_IDS = f"array_remove(array_compact(info.participants.puuid), '{BOT}')"

# Rule name -> SQL predicate. A match violates the rule if the predicate is true for any participant row.
RULES = {
    "no_time": "match_ts IS NULL",
    "no_picks": "picks = 0",
    "not_ten": f"picks NOT IN (0, {2 * TEAM_SIZE})",
    "repeated_player": "repeated_humans > 0",
    "null_field": f"pick IS NOT NULL AND ({_HAS_NULL_FIELD})",
    "negative_counter": f"{_MIN_COUNTER} < 0",
    "no_winner": "picks > 0 AND winners = 0",
    "unknown_champion": "champion IS NOT NULL AND NOT in_catalog",
}


def find_violations(matches: DataFrame, champions: DataFrame) -> DataFrame:
    """Return one row per match and violated `rule`.

    Duplicate documents violate the same rules, so only the check results need to be shuffled.
    """
    participants = (
        matches.selectExpr(
            "*",
            f"{PICK_COUNT} AS picks",
            f"{WINNER_COUNT} AS winners",
            f"size({_HUMAN_PLAYER_IDS}) - size(array_distinct({_HUMAN_PLAYER_IDS})) AS repeated_humans",
        )
        .selectExpr("*", "explode_outer(info.participants) AS pick")
        .selectExpr("*", "pick.championName AS champion")
    )
    violation_exprs = ", ".join(
        f"if(bool_or({condition}), '{rule}', NULL)" for rule, condition in RULES.items()
    )
    return (
        with_catalog_flag(participants, champions)
        .groupBy("match_id")
        .agg(expr(f"array({violation_exprs}) AS rules"))
        .selectExpr("match_id", "explode_outer(rules) AS rule")
        .filter("rule IS NOT NULL")
    )


def summarize_violations(violations: DataFrame, matches: DataFrame) -> DataFrame:
    """Report `violations`, matches `checked` and an `example_match` for every rule, violated or not."""
    summary_exprs = ", ".join(
        f"struct('{rule}' AS rule, count_if(rule = '{rule}') AS violations,"
        f" min(if(rule = '{rule}', match_id, NULL)) AS example_match)"
        for rule in RULES
    )
    match_count = matches.select(count_distinct("match_id")).scalar()
    return (
        violations.selectExpr(f"array({summary_exprs}) AS tallies")
        .selectExpr("inline(tallies)")
        .select("rule", "violations", match_count.alias("checked"), "example_match")
    )


def fetch_backlog(
    index: DataFrame, matches: DataFrame, length: int = HISTORY_LENGTH
) -> DataFrame:
    """Return indexed matches that have no usable document.

    `players` counts the players whose index lists the match, and `waiting_players` counts those who have it
    among their latest `length` matches.
    """
    fetch_status = matches.groupBy("match_id").agg(
        *exprs("bool_or(info IS NOT NULL) AS fetched", f"max({PICK_COUNT}) AS picks")
    )
    deduped_index = deduplicate_match_index(index)
    indexed_matches = deduped_index.groupBy("match_id").agg(
        *exprs("max(match_ts) AS match_ts", "count(*) AS players")
    )
    waiting_counts = (
        select_recent_matches(deduped_index, length)
        .groupBy("match_id")
        .agg(count("*").alias("waiting_players"))
    )
    return (
        indexed_matches.join(fetch_status, "match_id", "left")
        .filter("coalesce(picks, 0) = 0")
        .join(waiting_counts, "match_id", "left")
        .selectExpr(
            "match_id",
            "CASE WHEN fetched THEN 'empty' WHEN NOT fetched THEN 'failed' ELSE 'missing' END AS state",
            "match_ts",
            "players",
            "coalesce(waiting_players, 0) AS waiting_players",
        )
    )
