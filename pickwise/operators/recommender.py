"""The recommender: score the unplayed champions in a player's favorite roles and return the top N.

A player has hundreds of candidates, and sorting them would cost far more than scoring them. So the most
played offers are scored first, to get a lower bound on the top-N scores. The meta is then joined to the
profiles, and candidates below that threshold are pruned in the join condition, before any row is produced.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, expr, inline_outer, lit, struct

from pickwise.functions import scoring
from pickwise.operators.joins import is_broadcastable, join_lookup
from pickwise.operators.profiles import PLAYER_KEYS
from pickwise.operators.relational import (
    exprs,
    first_per_group,
    repartition_for_fanout,
    top_n_per_group,
)
from pickwise.rules import DEFAULT_WEIGHTS, FEATURES, RECOMMENDATIONS, Weights

# The profile columns the recommender reads, and the columns it returns in addition to the profile keys.
PROFILE_COLUMNS = ("roles", "pool", *FEATURES)
RANKED_COLUMNS = ("rank", "champion", "role", "win_rate", "games", "score")

_OFFER_FEATURES = tuple(f"champion_{name}" for name in FEATURES)
# Offers sampled per role and output rank to compute the score threshold. Affects speed only, never results.
_TRIAL_OFFERS_PER_RANK = 5


def build_offers(meta: DataFrame, champions: DataFrame) -> DataFrame:
    """Enrich meta rows with the player-independent scoring inputs: `popularity` and `champion_<feature>`."""
    features = champions.select("champion", *FEATURES).toDF(
        "champion", *_OFFER_FEATURES
    )
    offers = meta.join(features, "champion", "left")
    return offers.withColumn("popularity", scoring.popularity(col("games")))


def join_offers_by_role(profiles: DataFrame, offers: DataFrame) -> DataFrame:
    """Join each profile to every offer in its favorite roles; `role_rank` is the role's 1-based position.

    A null favorite role matches nothing. The output's `games` column comes from the offer.
    """
    return join_lookup(
        _explode_roles(repartition_for_fanout(profiles, PLAYER_KEYS)), offers, ["role"]
    )


def exclude_played(candidates: DataFrame) -> DataFrame:
    """Drop the champions that are in the player's pool, whatever role they were played in."""
    return candidates.filter("NOT array_contains(pool, champion)")


def score_candidates(
    profiles: DataFrame, offers: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return every candidate with its score terms and `score`, which is null if a feature or a mean is null."""
    candidates = _with_score_terms(
        exclude_played(join_offers_by_role(profiles, offers))
    )
    return candidates.withColumn("score", expr(scoring.weighted_score_sql(weights)))


def build_rankable_candidates(profiles: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the candidates that have a score. Rows with null features are dropped before the join fans out."""
    return score_candidates(
        profiles.dropna(subset=FEATURES), offers.dropna(subset=_OFFER_FEATURES)
    )


def shortlist_candidates(
    profiles: DataFrame,
    offers: DataFrame,
    score_exprs: Mapping[str, str],
    count: int = RECOMMENDATIONS,
    keys: Sequence[str] = PLAYER_KEYS,
    among: str = "true",
) -> DataFrame:
    """Prune the candidates per materialized profile and `setting` to a superset of the top `count` champions.

    `score_exprs` maps each setting to its SQL for `score`, over the score terms and `games`. A sample of the
    most played champions is hashed into `count` buckets. The bucket maxima belong to `count` distinct
    champions, so the lowest is a lower bound on the top scores; if a bucket is empty, nothing is pruned. Only
    candidates that satisfy `among` are sampled, so the bound holds for any subset of candidates containing those.
    """
    profiles = repartition_for_fanout(profiles.dropna(subset=FEATURES), keys)
    offers = offers.dropna(subset=_OFFER_FEATURES)
    top_offers = top_n_per_group(
        offers, ["role"], [desc("games"), "champion"], count * _TRIAL_OFFERS_PER_RANK
    )
    can_broadcast = is_broadcastable(offers)
    score_columns = [
        f"double({sql}) AS score_{i}" for i, sql in enumerate(score_exprs.values())
    ]

    def build_threshold_sql(i: int) -> str:
        bucket_maxima = [
            f"max(if(hand = {bucket}, score_{i}, double('-inf')))"
            for bucket in range(count)
        ]
        return f"array_min(array({', '.join(bucket_maxima)})) AS bar_{i}"

    sample = join_lookup(
        _explode_roles(profiles), top_offers, ["role"], small=can_broadcast
    ).filter(among)
    thresholds = (
        _with_score_terms(exclude_played(sample))
        .selectExpr(*keys, f"pmod(hash(champion), {count}) AS hand", *score_columns)
        .groupBy(*keys)
        .agg(*exprs(*map(build_threshold_sql, range(len(score_exprs)))))
    )
    profiles_with_thresholds = profiles.join(
        thresholds.hint("merge"), list(keys), "left"
    )
    predicates = [f"(score_{i} < bar_{i}) IS NOT TRUE" for i in range(len(score_exprs))]
    candidates = join_lookup(
        _explode_roles(profiles_with_thresholds), offers, ["role"], small=can_broadcast
    )
    shortlist = (
        _with_score_terms(candidates)
        .selectExpr("*", *score_columns)
        .filter(" OR ".join(predicates))
    )
    setting_structs = [
        struct(
            lit(name).alias("setting"),
            *exprs(f"score_{i} AS score", f"{predicate} AS clears"),
        )
        for i, (name, predicate) in enumerate(zip(score_exprs, predicates))
    ]
    return (
        exclude_played(shortlist)
        .select("*", inline_outer(array(*setting_structs)))
        .filter("clears")
    )


def rank_by_setting(
    profiles: DataFrame,
    offers: DataFrame,
    score_exprs: Mapping[str, str],
    count: int = RECOMMENDATIONS,
) -> DataFrame:
    """Return each player's top candidates per `setting`. `score_exprs` maps each setting to its `score` SQL."""
    return _rank_by_score(
        shortlist_candidates(profiles, offers, score_exprs, count),
        [*PLAYER_KEYS, "setting"],
        count,
    )


def recommend(
    profiles: DataFrame,
    offers: DataFrame,
    count: int = RECOMMENDATIONS,
    weights: Weights = DEFAULT_WEIGHTS,
    distinct_champions: bool = False,
    keys: Sequence[str] = PLAYER_KEYS,
) -> DataFrame:
    """Return the top `count` candidates per profile. A profile without candidates produces no rows.

    A champion may appear once per role, or with `distinct_champions` in its best role only. `profiles` is read
    twice, so materialize it first.
    """
    shortlist = shortlist_candidates(
        profiles, offers, {"chosen": scoring.weighted_score_sql(weights)}, count, keys
    )
    if distinct_champions:
        shortlist = first_per_group(
            shortlist, [*keys, "champion"], [desc("score"), "role"]
        )
    return _rank_by_score(shortlist, keys, count).select(*keys, *RANKED_COLUMNS)


def _explode_roles(profiles: DataFrame) -> DataFrame:
    exploded = profiles.drop("games").selectExpr(
        "*", "posexplode_outer(roles) AS (place, role)"
    )
    return exploded.selectExpr("* EXCEPT (place)", "place + 1 AS role_rank")


def _with_score_terms(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn(
        "distance", scoring.euclidean_distance(_OFFER_FEATURES, FEATURES)
    ).withColumns(
        {
            "similarity": scoring.similarity(col("distance")),
            "difficulty_fit": scoring.difficulty_fit(
                col("champion_difficulty"), col("difficulty")
            ),
        }
    )


def _rank_by_score(candidates: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Return the top `count` candidates per group by descending score, breaking ties by champion, then role."""
    return top_n_per_group(candidates, keys, [desc("score"), "champion", "role"], count)
