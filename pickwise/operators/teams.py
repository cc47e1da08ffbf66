"""Champion matchup, synergy and team composition statistics.

A *side* is the set of picks with the same match and non-null team. It counts as a win if any of its picks won.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pickwise.functions.labels import argmax_label
from pickwise.operators.joins import join_lookup
from pickwise.operators.picks import (
    KNOWN_TEAMS,
    PICK_COUNT,
    distinct_matches,
    explode_picks,
)
from pickwise.operators.relational import exprs, explode_member_pairs
from pickwise.rules import RANKED, STYLES, TEAM_SIZE
from pickwise.sources.scratch import materialize


def select_decided_matches(matches: DataFrame) -> DataFrame:
    """Return deduplicated, timestamped ranked matches whose ten participants are five `winners` and five `losers`."""
    ranked = matches.filter(f"info.gameMode = '{RANKED}' AND match_ts IS NOT NULL")
    results = ranked.filter(f"{PICK_COUNT} = {2 * TEAM_SIZE}").selectExpr(
        "match_id",
        "match_ts",
        "filter(info.participants, seated -> seated.win) AS winners",
        "filter(info.participants, seated -> NOT seated.win) AS losers",
    )
    return distinct_matches(results).filter(
        f"size(winners) = {TEAM_SIZE} AND size(losers) = {TEAM_SIZE}"
    )


def lane_matchups(matches: DataFrame) -> DataFrame:
    """Compute head-to-head records per role, from both champions' perspectives.

    A matchup is a role with exactly two picks in a match: one winner and one loser, on different champions.
    Each pick is compared with the first pick in its role, so only the second pick of a matchup passes the filter.
    """
    lineups = distinct_matches(matches).selectExpr(
        "info", "info.participants AS seats", "info.participants.teamPosition AS roles"
    )
    matchups = (
        explode_picks(lineups)
        .selectExpr("*", "get(seats, int(array_position(roles, role)) - 1) AS first")
        .filter("win <> first.win AND champion <> first.championName")
        .filter("size(roles) - size(array_remove(roles, role)) = 2")
    )
    both_directions_sql = "stack(2, champion, first.championName, win, first.championName, champion, first.win)"
    return (
        matchups.selectExpr(
            "role", f"{both_directions_sql} AS (champion, opponent, won)"
        )
        .groupBy("role", "champion", "opponent")
        .agg(
            *exprs(
                "count(*) AS games",
                "count_if(won) AS wins",
                "count_if(won) / count(*) AS win_rate",
            )
        )
    )


def duo_synergy(matches: DataFrame) -> DataFrame:
    """Compute the win rate of each champion pair on the same side, and the mean of their individual win rates."""
    lineups = (
        distinct_matches(matches)
        .selectExpr("info", f"explode_outer({KNOWN_TEAMS}) AS team")
        .selectExpr("filter(info.participants, seated -> seated.teamId = team) AS side")
        .selectExpr(
            "array_contains(side.win, true) IS TRUE AS won",
            "sort_array(array_distinct(array_compact(side.championName))) AS lineup",
        )
    )
    pair_rates = explode_member_pairs(lineups, "lineup").groupBy("first", "second")
    pair_rates = materialize(
        pair_rates.agg(*exprs("count(*) AS games", "avg(int(won)) AS win_rate")),
        "duo-rates",
    )
    champion_rates = pair_rates.filter("first = second").select("first", "win_rate")
    return (
        pair_rates.filter("first < second")
        .join(champion_rates.toDF("first", "first_rate"), "first")
        .join(champion_rates.toDF("second", "second_rate"), "second")
        .selectExpr(
            "first AS champion_a",
            "second AS champion_b",
            "games",
            "win_rate",
            "(first_rate + second_rate) / 2 AS expected_rate",
        )
    )


def team_style_win_rates(picks: DataFrame, champions: DataFrame) -> DataFrame:
    """Compute the win rate per mix of attack, defense and magic champions, over full sides with known styles."""
    styles = champions.select(
        "champion", argmax_label({name: col(name) for name in STYLES}).alias("style")
    )
    count_columns = [f"{name}_picks" for name in STYLES]
    count_aggs = [f"int(count_if(style = '{name}')) AS {name}_picks" for name in STYLES]
    return (
        join_lookup(picks.filter("team IS NOT NULL"), styles, ["champion"], "left")
        .groupBy("match_id", "team")
        .agg(*exprs("count_if(win) > 0 AS won", "count(*) AS picks", *count_aggs))
        .filter(f"picks = {TEAM_SIZE} AND {' + '.join(count_columns)} = {TEAM_SIZE}")
        .groupBy(*count_columns)
        .agg(*exprs("count(*) AS sides", "avg(int(won)) AS win_rate"))
    )
