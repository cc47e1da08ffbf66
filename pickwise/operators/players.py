"""The player base: segments, standing among peers, and how players change over time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from pickwise.functions.scoring import euclidean_distance
from pickwise.operators.history import build_history
from pickwise.operators.joins import join_lookup
from pickwise.operators.ordered import (
    split_into_overlapping_blocks,
    running_total,
    with_position,
)
from pickwise.operators.picks import PLAY_ORDER
from pickwise.operators.profiles import (
    build_profiles,
    summarize_history,
    with_features,
    with_labels,
)
from pickwise.operators.relational import exprs, share_of_total, top_n_per_group
from pickwise.rules import BOT, FEATURES, HISTORY_LENGTH, PERFORMANCE_COUNTERS, STYLES
from pickwise.sources.scratch import materialize

# Experience bands by the last game that they include; later games fall in the open band.
_EXPERIENCE_BANDS = {1: "1", 5: "2-5", 20: "6-20"}
_OPEN_BAND = "21+"


def player_segments(profiles: DataFrame) -> DataFrame:
    """Players counted by main role, dominant stat and levels, with the win rate of all their matches."""
    levels = [f"{name}_level" for name in STYLES]
    segments = (
        with_labels(profiles)
        .groupBy(expr("roles[0] AS main_role"), "dominant_stat", *levels)
        .agg(*exprs("count(*) AS players", "sum(wins) / sum(games) AS win_rate"))
    )
    segments = materialize(segments, "segments")
    share = share_of_total(segments, "players").alias("share")
    return segments.select(
        "main_role", "dominant_stat", *levels, "players", share, "win_rate"
    )


def player_percentiles(history: DataFrame) -> DataFrame:
    """The share of same-role peers that each player strictly beats in mean kills, assists and vision.

    A role holds a large part of all players, so ranks come from a running total over the distinct means.
    """
    # Within a struct, a null role joins like any other.
    means = summarize_history(history).selectExpr(
        "player_id", "struct(roles[0] AS role) AS peer_group", *PERFORMANCE_COUNTERS
    )
    players = materialize(means, "means")
    scores = players.unpivot(
        ["player_id", "peer_group"], list(PERFORMANCE_COUNTERS), "stat", "mean"
    )
    score = ["peer_group", "stat", "mean"]
    peers = players.groupBy("peer_group").agg(count("*").alias("peers"))
    standings = (
        running_total(
            scores.groupBy(*score).count(), ["peer_group", "stat"], ["mean"], "count"
        )
        .transform(join_lookup, peers, ["peer_group"])
        .selectExpr(
            *score, "peers", "(running_total - count) / greatest(peers - 1, 1) AS pct"
        )
    )
    return (
        join_lookup(scores, materialize(standings, "standings"), score)
        .groupBy("player_id", col("peer_group.role").alias("main_role"), "peers")
        .agg(
            *exprs(
                *[
                    f"max(if(stat = '{stat}', pct, NULL)) AS {stat}_pct"
                    for stat in PERFORMANCE_COUNTERS
                ]
            )
        )
    )


def profile_drift(
    index: DataFrame,
    matches: DataFrame,
    champions: DataFrame,
    length: int = HISTORY_LENGTH,
) -> DataFrame:
    """How each player's latest `length` matches differ from the `length` before them."""
    history = build_history(
        index, matches, 2 * length, [f"recency <= {length} AS is_recent"]
    )
    profile = f"struct(games, roles, pool, {', '.join(FEATURES)})"
    drift = euclidean_distance(
        *[[f"{side}.{name}" for name in FEATURES] for side in ("recent", "earlier")]
    )
    return (
        build_profiles(history, champions, ["player_id", "is_recent"])
        .groupBy("player_id")
        .agg(
            expr(f"first({profile}) FILTER (WHERE is_recent) AS recent"),
            expr(f"first({profile}) FILTER (WHERE NOT is_recent) AS earlier"),
        )
        .filter("recent IS NOT NULL AND earlier IS NOT NULL")
        .withColumn("drift", drift)
        .selectExpr(
            "player_id",
            "int(recent.games) AS recent_games",
            "int(earlier.games) AS earlier_games",
            "recent.roles[0] AS recent_role",
            "earlier.roles[0] AS earlier_role",
            "size(array_except(recent.pool, earlier.pool)) AS new_champions",
            "drift",
        )
    )


def compute_rolling_form(
    careers: DataFrame, champions: DataFrame, length: int = HISTORY_LENGTH
) -> DataFrame:
    """Each player's form and profile going into every match, from the `length` matches before it.

    `careers` holds one dated pick per player and match. A sliding frame would be summed anew for every row,
    so each sum is the difference of two running totals.
    """
    played = careers.select(*PLAY_ORDER, "champion", "win", "kills")
    blocks = split_into_overlapping_blocks(with_position(played, PLAY_ORDER), length)
    means = ("win_rate", "kills", *FEATURES)
    totals = {
        f"{name}_{total}": f"{total}({name})"
        for name in means
        for total in ("sum", "count")
    }
    in_block = "PARTITION BY player_id, block ORDER BY position"
    earlier = f"{in_block} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    since_start = [f"{sql} OVER ({earlier}) AS {name}" for name, sql in totals.items()]
    recent = [
        f"{name} - coalesce(lag({name}, {length}) OVER ({in_block}), 0) AS {name}"
        for name in totals
    ]
    row = ["player_id", "match_id", "block", "position", "is_context"]
    return (
        with_features(blocks.selectExpr("*", "int(win IS TRUE) AS win_rate"), champions)
        .selectExpr(*row, *since_start)
        .selectExpr(*row, *recent)
        .filter("NOT is_context")
        .selectExpr(
            "player_id",
            "match_id",
            "int(win_rate_count) AS past_games",
            *[f"try_divide({name}_sum, {name}_count) AS {name}" for name in means],
        )
    )


def learning_curves(careers: DataFrame, champions: DataFrame) -> DataFrame:
    """Win rate by catalog difficulty and by how often the human player had played the champion.

    `careers` holds one dated pick with a champion per player and match. Only a player's first games on a
    champion need numbering: every game is counted in the open band, and those are then moved into their own.
    """
    humans = careers.filter(f"player_id <> '{BOT}'")
    played = materialize(humans.select(*PLAY_ORDER, "champion", "win"), "careers")
    early = top_n_per_group(
        played,
        ["player_id", "champion"],
        ["match_ts", "match_id"],
        max(_EXPERIENCE_BANDS),
    )
    band = " ".join(
        f"WHEN rank <= {last} THEN '{label}'"
        for last, label in _EXPERIENCE_BANDS.items()
    )
    game = ["player_id", "champion", "win"]
    entries = played.selectExpr(
        *game, f"'{_OPEN_BAND}' AS experience", "1 AS weight"
    ).union(
        early.selectExpr(*game, f"stack(2, CASE {band} END, 1, '{_OPEN_BAND}', -1)")
    )
    return (
        with_features(entries, champions)
        .groupBy("difficulty", "experience", "player_id")
        .agg(*exprs("sum(weight) AS games", "sum(if(win, weight, 0)) AS wins"))
        .filter("games > 0")
        .groupBy("difficulty", "experience")
        .agg(
            *exprs(
                "sum(games) AS games",
                "count(*) AS players",
                "sum(wins) / sum(games) AS win_rate",
            )
        )
    )
