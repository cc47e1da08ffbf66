"""Format recommendations for display: round values, add images and nest them into one report per request."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, struct

from pickwise.functions.numbers import round_exact
from pickwise.functions.text import split_tags
from pickwise.operators.joins import HotKeys, join_lookup
from pickwise.operators.profiles import round_profiles
from pickwise.rules import FEATURES, PERFORMANCE_COUNTERS
from pickwise.sources.scratch import materialize

DISPLAY_COLUMNS = (
    "champion",
    "win_rate",
    "games",
    "score",
    "tags",
    "difficulty",
    "icon",
    "splash",
)
# Aggregate expression for reports that include the number of games they are based on.
HISTORY_GAMES = "int(count(*)) AS history_games"

_NESTED_COLUMNS = ("roles", "profile", "recommendations")


def with_images(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the `icon` and `splash` of each row's champion; null if no asset alias matches the name."""
    return join_lookup(df, _build_image_lookup(aliases), ["champion"], "left")


def format_recommendations(
    recommendations: DataFrame, champions: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Round the metrics of ranked rows and add each champion's tags, difficulty and images."""
    details = champions.select("champion", "tags", "difficulty").join(
        _build_image_lookup(aliases), "champion", "full"
    )
    return (
        join_lookup(
            recommendations, materialize(details, "details"), ["champion"], "left"
        )
        .withColumns(
            {
                "win_rate": round_exact(col("win_rate"), 3),
                "score": round_exact(col("score"), 4),
            }
        )
        .select("player_id", "rank", *DISPLAY_COLUMNS)
    )


def recommendation_cards(formatted: DataFrame) -> DataFrame:
    """Build one card per recommendation, with cleaned tags and the player's total number of `cards`."""
    card_count = count("*").over(Window.partitionBy("player_id"))
    return formatted.withColumns(
        {"cards": card_count, "tags": split_tags(col("tags"))}
    ).selectExpr(
        "player_id",
        "rank",
        "int(cards) AS cards",
        "champion",
        "splash",
        "size(tags) AS tag_count",
        "array_join(tags, '|') AS tag_list",
    )


def build_player_reports(
    profiles: DataFrame, formatted: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build one report per player: favorite `roles`, rounded `profile` and ordered `recommendations`.

    `recommendations` may be empty. `extra_columns` lists additional profile columns to include.
    """
    display_struct = f"struct({', '.join(DISPLAY_COLUMNS)}) AS shown"
    recommendations_by_player = formatted.groupBy("player_id").agg(
        expr(
            f"sort_array(collect_list(struct(rank, {display_struct}))).shown AS recommendations"
        )
    )
    return (
        round_profiles(profiles)
        .join(recommendations_by_player, "player_id", "left")
        .select(
            *dict.fromkeys(["player_id", *extra_columns]),
            "roles",
            struct(*FEATURES, *PERFORMANCE_COUNTERS).alias("profile"),
            expr("coalesce(recommendations, array()) AS recommendations"),
        )
    )


def join_requests_to_reports(
    requests: DataFrame,
    reports: DataFrame,
    hot_players: HotKeys | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Inner-join resolved, materialized requests to player reports, so repeat requests reuse one report.

    Pass `hot_players` if the most requested players have already been computed.
    """
    served = (hot_players or HotKeys(requests, ["player_id"])).join(requests, reports)
    return served.select("request_id", *extra_columns, "name", "tag", *_NESTED_COLUMNS)


def find_unserved_requests(
    requests: DataFrame, profiles: DataFrame, hot_players: HotKeys | None = None
) -> DataFrame:
    """Return resolved requests with no profile; `reason` is 'bad_handle', 'unknown_account' or 'empty_history'."""
    hot_players = hot_players or HotKeys(requests, ["player_id"])
    unserved = hot_players.join(requests, profiles.select("player_id"), "left_anti")
    reason_sql = "if(status = 'ok', 'empty_history', status) AS reason"
    return unserved.selectExpr("request_id", "name", "tag", reason_sql)


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Flatten reports to one row per recommendation; a report without any produces one row with rank 0."""
    return reports.selectExpr(
        "*", "posexplode_outer(recommendations) AS (place, shown)"
    ).selectExpr(
        *reports.drop(*_NESTED_COLUMNS).columns,
        "get(roles, 0) AS first_role",
        "get(roles, 1) AS second_role",
        "profile.*",
        "coalesce(place + 1, 0) AS rank",
        "shown.champion",
        "shown.win_rate",
        "shown.games",
        "shown.score",
        "shown.tags",
        "shown.difficulty AS champion_difficulty",
        "shown.icon",
        "shown.splash",
    )


def _build_image_lookup(aliases: DataFrame) -> DataFrame:
    return aliases.selectExpr("alias AS champion", "icon", "splash")
