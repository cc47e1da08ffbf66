"""Meta statistics: pick counts and win rates per champion and role."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from pickwise.functions.numbers import wilson_lower_bound
from pickwise.operators import dump
from pickwise.operators.relational import exprs, share_of_group, with_previous_value
from pickwise.rules import MIN_GAMES, ROLES

META_COLUMNS = ("champion", "individual_role", "win")


def count_picks(picks: DataFrame, *keys: str) -> DataFrame:
    """Count `games` and `wins` per group. Null champions are excluded; a null result counts as a loss."""
    return (
        picks.filter("champion IS NOT NULL")
        .groupBy(*keys)
        .agg(*exprs("count(*) AS games", "count_if(win) AS wins"))
    )


def count_picks_from_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """`games` and `wins` per champion, role and any further columns of raw dump lines, stored or streamed."""
    return count_picks(
        dump.dump_picks(dump.parse_lines(lines, META_COLUMNS)),
        *keys,
        "champion",
        "role",
    )


def add_counts(
    counts: DataFrame, keys: Sequence[str] = ("champion", "role")
) -> DataFrame:
    """Sum partial `games` and `wins` counts by `keys`."""
    return counts.groupBy(*keys).agg(*exprs("sum(games) AS games", "sum(wins) AS wins"))


def to_meta(counts: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Compute the win rate of each champion and role with strictly more than `min_games` games."""
    return counts.filter(f"games > {min_games}").selectExpr(
        "champion", "role", "wins / games AS win_rate", "games"
    )


def build_meta(lines: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Build the meta from raw dump lines. Duplicates are counted; malformed lines contribute no picks."""
    return to_meta(count_picks_from_lines(lines), min_games)


def build_meta_from_picks(picks: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Build the same meta as `build_meta` from already parsed dump picks."""
    return to_meta(count_picks(picks, "champion", "role"), min_games)


def build_deduplicated_meta(lines: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Build the meta from the latest record of each valid match, with `raw_games` counted over all lines."""
    parsed = dump.materialize_parsed_lines(lines, META_COLUMNS)
    deduped_meta = to_meta(
        count_picks(dump.dump_picks(dump.latest_copies(parsed)), "champion", "role"),
        min_games,
    )
    raw_counts = count_picks(dump.dump_picks(parsed), "champion", "role")
    return (
        deduped_meta.alias("kept")
        .join(
            raw_counts.alias("raw"),
            expr("kept.champion = raw.champion AND kept.role <=> raw.role"),
        )
        .selectExpr("kept.*", "raw.games AS raw_games")
    )


def build_sampled_meta(lines: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Estimate the meta by parsing only a deterministic sample of lines, with no minimum game count."""
    return count_picks_from_lines(
        dump.sample_lines(lines, 1 / one_in, seed)
    ).selectExpr(
        "champion",
        "role",
        "games AS sampled_games",
        f"games * {one_in} AS est_games",
        "wins / games AS win_rate",
    )


def build_meta_by_patch(lines: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Build the meta per patch, with pick share by role. Small groups are kept and flagged as unsupported."""
    picks = dump.dump_picks(dump.parse_lines(lines, ("patch", *META_COLUMNS)))
    return (
        count_picks(picks, "patch", "champion", "role")
        .withColumn("pick_share", share_of_group("games", "patch", "role"))
        .selectExpr(
            "patch",
            "champion",
            "role",
            "games",
            "wins / games AS win_rate",
            "pick_share",
            f"games > {min_games} AS supported",
        )
    )


def patch_shifts(patch_meta: DataFrame) -> DataFrame:
    """Compute win rate and pick share changes since the previous patch, with a two-proportion z-score.

    `patch_meta` is read three times, so pass the materialized output of `build_meta_by_patch`.
    """
    current = patch_meta.filter("patch IS NOT NULL")
    version_order = exprs(
        *[
            f"try_cast(split_part(patch, '.', {part}) AS decimal(38, 0))"
            for part in (1, 2)
        ]
    )
    previous = current.selectExpr(
        "champion",
        "role",
        *[
            f"{name} AS previous_{name}"
            for name in ("patch", "games", "win_rate", "pick_share")
        ],
    )
    pooled_rate = "(win_rate * games + previous_win_rate * previous_games) / (games + previous_games)"
    standard_error = (
        "sqrt(pooled_rate * (1 - pooled_rate) * (1 / games + 1 / previous_games))"
    )
    return (
        current.join(with_previous_value(current, "patch", version_order), "patch")
        .join(previous, ["previous_patch", "champion", "role"])
        .selectExpr(
            "*",
            f"{pooled_rate} AS pooled_rate",
            "win_rate - previous_win_rate AS win_rate_change",
        )
        .selectExpr(
            "patch",
            "champion",
            "role",
            "previous_patch",
            "games",
            "previous_games",
            "win_rate_change",
            "pick_share / previous_pick_share AS pick_share_ratio",
            f"try_divide(win_rate_change, {standard_error}) AS z",
        )
    )


def build_smoothed_meta(counts: DataFrame) -> DataFrame:
    """Shrink win rates towards the role mean, more strongly for smaller samples (empirical Bayes).

    Between-champion variance is estimated from the variation within a role beyond sampling error (DerSimonian
    and Laird, 1986). `trust` is the fraction of a champion's deviation from the role mean that is retained.
    """
    over_role = "OVER (PARTITION BY role)"
    excess = f"sum(games * pow(win_rate - usual, 2)) {over_role} - (count(*) {over_role} - 1) * usual * (1 - usual)"
    effective_games = f"sum(games) {over_role} - sum(double(games) * games) {over_role} / sum(games) {over_role}"
    return (
        counts.selectExpr(
            "*",
            "wins / games AS win_rate",
            f"sum(wins) {over_role} / sum(games) {over_role} AS usual",
        )
        .selectExpr("*", f"try_divide({excess}, {effective_games}) AS variance")
        .selectExpr(
            "*",
            "if(variance > 0, variance / (variance + usual * (1 - usual) / games), 0) AS trust",
        )
        .withColumn("smoothed_win_rate", expr("usual + trust * (win_rate - usual)"))
        .select("champion", "role", "games", "win_rate", "trust", "smoothed_win_rate")
    )


def tier_list(meta: DataFrame) -> DataFrame:
    """Rank champions within each valid role by Wilson lower bound, so small samples cannot inflate a rank."""
    rank = row_number().over(
        Window.partitionBy("role").orderBy(desc("lower_bound"), "champion")
    )
    return (
        meta.filter(col("role").isin(*ROLES))
        .withColumn("lower_bound", wilson_lower_bound(col("win_rate"), col("games")))
        .select(
            "role", "champion", rank.alias("rank"), "games", "win_rate", "lower_bound"
        )
    )
