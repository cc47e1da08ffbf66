"""How the recommender behaves: what drives it, whom it favors, and whether players follow it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count_distinct, expr

from pickwise.functions.scoring import quantize_score_sql, weighted_score_sql
from pickwise.operators.meta import count_picks
from pickwise.operators.recommender import rank_by_setting
from pickwise.operators.relational import build_dimension_grid, exprs, share_of_total
from pickwise.rules import DEFAULT_WEIGHTS, RECOMMENDATIONS, SCORE_TERMS, Weights
from pickwise.sources.scratch import materialize

# The rankings that a backtest compares, and the SQL for what each goes by.
_RANKING_METHODS = {"hybrid": weighted_score_sql(), "popular": "games"}


def weight_sensitivity(
    profiles: DataFrame,
    offers: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    count: int = RECOMMENDATIONS,
) -> DataFrame:
    """How the choices change when each term of the score is switched off in turn; one row per setting."""
    settings = {"default": weights} | {
        f"no_{term}": weights._replace(**{term: 0}) for term in SCORE_TERMS
    }
    scores = {
        name: quantize_score_sql(weighted_score_sql(setting))
        for name, setting in settings.items()
    }
    default_rank = "min(if(setting = 'default', rank, NULL)) OVER (PARTITION BY player_id, champion, role)"
    tallies = (
        rank_by_setting(profiles, offers, scores, count)
        .selectExpr("*", f"{default_rank} AS default_rank")
        .groupBy("setting")
        .agg(
            *exprs(
                "count_if(rank = 1) AS players",
                "count(*) AS slots",
                "count_if(rank = 1 AND NOT default_rank <=> 1) AS changed_first",
                "count(default_rank) AS kept_slots",
                "count(DISTINCT champion) AS champions",
            )
        )
    )
    names = build_dimension_grid(profiles.sparkSession, setting=list(settings))
    return names.join(tallies, "setting", "left").fillna(0)


def recommendation_exposure(
    recommendations: DataFrame, profiles: DataFrame, champions: DataFrame
) -> DataFrame:
    """Each catalog champion's share of all recommendations, beside its share of all recent play."""
    offered = recommendations.groupBy("champion").agg(
        F.count("*").alias("slots"),
        count_distinct("player_id").alias("players"),
        expr("count_if(rank = 1) AS first_places"),
    )
    played = (
        profiles.selectExpr("explode(played) AS champion").groupBy("champion").count()
    )
    counts = materialize(offered.join(played, "champion", "full"), "exposure")
    return (
        champions.select("champion")
        .join(counts, "champion", "left")
        .fillna(0)
        .select(
            *offered.columns,
            share_of_total(counts, "slots").alias("slot_share"),
            share_of_total(counts, "count").alias("play_share"),
        )
    )


def with_adoptions(profiles: DataFrame, later_picks: DataFrame) -> DataFrame:
    """Add `adopted`: the champions outside the pool that the player picked afterwards, possibly none."""
    later = later_picks.groupBy("player_id").agg(
        collect_set("champion").alias("adopted")
    )
    # Size estimates ignore that a document explodes into many picks, and could choose a broadcast.
    followed = profiles.join(later.hint("merge"), "player_id", "left")
    return followed.withColumn(
        "adopted", expr("array_except(coalesce(adopted, array()), pool)")
    )


def recommendation_outcomes(
    profiles: DataFrame, recommendations: DataFrame, later_picks: DataFrame
) -> DataFrame:
    """Profiled players' later win rate by `kind` of champion: 'familiar', 'recommended' or 'other_new'."""
    offered = recommendations.groupBy("player_id").agg(
        collect_set("champion").alias("offered")
    )
    players = profiles.select("player_id", "pool").join(offered, "player_id", "left")
    kind = """
        CASE
            WHEN array_contains(pool, champion) THEN 'familiar'
            WHEN array_contains(offered, champion) THEN 'recommended'
            ELSE 'other_new'
        END AS kind
    """
    return (
        count_picks(later_picks, "player_id", "champion")
        .join(players.hint("merge"), "player_id")
        .groupBy(expr(kind))
        .agg(
            *exprs(
                "count(DISTINCT player_id) AS players",
                "sum(games) AS games",
                "sum(wins) AS wins",
            )
        )
        .selectExpr("kind", "players", "games", "wins / games AS win_rate")
    )


def backtest(
    profiles: DataFrame, offers: DataFrame, count: int = RECOMMENDATIONS
) -> DataFrame:
    """Hit rate and mean reciprocal rank of the top k, for the score and for ranking by popularity alone.

    `profiles` come from `with_adoptions`. Players count if they have both a candidate and an adoption.
    """
    results = (
        rank_by_setting(
            profiles.filter("size(adopted) > 0"), offers, _RANKING_METHODS, count
        )
        .groupBy("player_id", "setting")
        .agg(
            expr("min(if(array_contains(adopted, champion), rank, NULL)) AS first_hit")
        )
        .selectExpr(
            "setting AS method", "first_hit", f"explode(sequence(1, {count})) AS k"
        )
        .groupBy("method", "k")
        .agg(
            *exprs(
                "count(*) AS players",
                "count_if(first_hit <= k) AS hits",
                "count_if(first_hit <= k) / count(*) AS hit_rate",
                "avg(if(first_hit <= k, 1 / first_hit, 0)) AS mrr",
            )
        )
    )
    rows = build_dimension_grid(
        profiles.sparkSession, method=list(_RANKING_METHODS), k=range(1, count + 1)
    )
    return rows.join(results, ["method", "k"], "left").fillna(0, ["players", "hits"])
