"""Tests that check models against brute-force references or held-out matches from the synthetic season."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pickwise.models import draft, embeddings, playstyles, roles, score_weights
from pickwise.models.latent_factors import LatentFactorModel
from pickwise.models.strength import fit_champion_strength
from pickwise.models.switch_rank import compute_switch_rank
from pickwise.plans import models
from pickwise.rules import COUNTERS, CUTOFF, FEATURES, SCORE_TERMS, STYLES
from tests.support import season as planted
from tests.support.builders import make_df
from tests.support.compare import collect_as_dict, rows, stated

DRAFTS_SCHEMA = "first array<string>, second array<string>, won boolean"
PLAYS_SCHEMA = "player_id string, champion string"


def test_player_ratings_match_reference_elo_implementation(spark, season):
    picks = (
        stated("flatten_picks", season)
        .query("game_mode == 'RANKED'")
        .dropna(subset="match_ts")
    )
    ratings = defaultdict(lambda: 1500.0)
    results = defaultdict(list)
    for _, week_picks in picks.groupby(picks["match_ts"].dt.to_period("W")):
        residuals_by_player = defaultdict(list)
        for _, match_picks in week_picks.groupby("match_id"):
            winners, losers = (
                match_picks["player_id"][match_picks["win"] == won]
                for won in (True, False)
            )
            if (
                len(match_picks) == match_picks["player_id"].nunique() == 10
                and len(winners) == len(losers) == 5
            ):
                rating_diff = np.mean([ratings[p] for p in winners]) - np.mean(
                    [ratings[p] for p in losers]
                )
                for player, won in zip(match_picks["player_id"], match_picks["win"]):
                    residuals_by_player[player].append(
                        (1 if won else -1) / (1 + 10 ** (rating_diff / 400))
                    )
                    results[player].append(won)
        for player, residuals in residuals_by_player.items():
            ratings[player] += 400 * sum(residuals) / (len(residuals) + 20)
    expected = [
        (p, len(won), sum(won), pytest.approx(ratings[p], rel=1e-12))
        for p, won in results.items()
    ]
    assert rows(models.player_ratings(spark, season)) == sorted(expected)


def test_meta_by_rating_buckets_matches_by_mean_rating(spark, season):
    def is_rated(match_picks):
        outcome_counts = match_picks["win"].value_counts().to_dict()
        return len(match_picks) == match_picks[
            "player_id"
        ].nunique() == 10 and outcome_counts == {True: 5, False: 5}

    picks = (
        stated("flatten_picks", season)
        .query("game_mode == 'RANKED'")
        .dropna(subset="match_ts")
    )
    rated_picks = (
        picks.groupby("match_id")
        .filter(is_rated)
        .merge(models.player_ratings(spark, season).toPandas())
    )
    rated_picks["rating_from"] = (
        rated_picks.groupby("match_id")["rating"].transform("mean") // 50 * 50
    )
    group_keys = ["rating_from", "role", "champion"]
    groups = rated_picks.fillna({"role": ""}).groupby(group_keys)["win"]
    actual = (
        models.meta_by_rating(spark, season).fillna("").toPandas().set_index(group_keys)
    )
    assert actual["games"].to_dict() == groups.size().to_dict()
    assert actual["win_rate"].to_dict() == pytest.approx(groups.mean().to_dict())
    np.testing.assert_allclose(actual.groupby(group_keys[:2])["pick_share"].sum(), 1)


def test_champion_strengths_satisfy_bradley_terry_equations(spark, season):
    actual = (
        models.champion_strength(spark, season)
        .toPandas()
        .set_index(["role", "champion"])
    )
    matchup_groups = stated("lane_matchups", season).groupby(["role", "champion"])
    assert len(actual) == matchup_groups.ngroups
    for (role, name), matchups in matchup_groups:
        games, wins, strength = actual.loc[role, name]
        opponent_strengths = actual["strength"][role][matchups["opponent"]].to_numpy()
        assert (games, wins) == (matchups["games"].sum(), matchups["wins"].sum())
        assert wins + 1 == pytest.approx(
            2 * strength / (strength + 1)
            + sum(matchups["games"] * strength / (strength + opponent_strengths)),
            1e-9,
        )


def test_strengths_are_finite_for_undefeated_champions_and_disconnected_groups(spark):
    records = [("a", "b", 3_000, 3_000), ("b", "c", 1, 1), ("x", "y", 900, 200)]
    records += [
        (opponent, name, games, games - wins) for name, opponent, games, wins in records
    ]
    matchup_rows = [("TOP", *record) for record in records]
    matchups_df = make_df(
        spark,
        "role string, champion string, opponent string, games long, wins long",
        matchup_rows,
    )
    strengths = collect_as_dict(
        fit_champion_strength(matchups_df), "champion", "strength"
    )
    for name, strength in strengths.items():
        matchups = [record[1:] for record in records if record[0] == name]
        expected = 2 * strength / (strength + 1) + sum(
            games * strength / (strength + strengths[opponent])
            for opponent, games, _ in matchups
        )
        assert sum(wins for *_, wins in matchups) + 1 == pytest.approx(expected, 1e-9)


def test_switch_rank_matches_pagerank_stationary_distribution(spark, season):
    history = stated("build_history", season).sort_values(["match_ts", "match_id"])
    names = sorted(set(history["champion"]))
    switch_counts = np.zeros((len(names), len(names)))
    for _, champion_sequence in history.groupby("player_id")["champion"]:
        for source, target in zip(champion_sequence, champion_sequence[1:]):
            switch_counts[names.index(source), names.index(target)] += source != target
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else row + 1 / len(names)
            for row in switch_counts
        ]
    )
    pagerank = np.linalg.matrix_power(
        0.85 * transition_matrix + 0.15 / len(names), 500
    )[0]
    expected = zip(
        names,
        switch_counts.sum(axis=0),
        switch_counts.sum(axis=1),
        [pytest.approx(p, 1e-9) for p in pagerank],
    )
    assert rows(models.champion_switch_rank(spark, season)) == list(expected)


def test_switch_rank_handles_dangling_nodes(spark):
    history_rows = [("ana", n, n, name) for n, name in enumerate("aabcbd")] + [
        ("bo", 0, 0, "e")
    ]
    history_df = make_df(
        spark,
        "player_id string, match_ts int, match_id int, champion string",
        history_rows,
    )
    # Expected visits with one random walk starting at each node: a = e = 1, c = d = 1 + 0.425 b, b = 1.85 + 0.85 c.
    b = 2.7 / (1 - 0.85 * 0.425)
    visits = np.array([1, b, 1 + 0.425 * b, 1 + 0.425 * b, 1])
    expected_ranks = [pytest.approx(rank, 1e-9) for rank in visits / visits.sum()]
    assert rows(compute_switch_rank(history_df)) == list(
        zip("abcde", [0, 2, 1, 1, 0], [1, 2, 1, 0, 0], expected_ranks)
    )


def test_learned_weights_minimize_regularized_log_loss(spark, season):
    holdout = stated("later_champions", season)
    examples = stated("early_candidates", season).merge(holdout, "left", indicator=True)
    features = np.c_[np.ones(len(examples)), examples[list(SCORE_TERMS)]]
    labels = (examples["_merge"] == "both").to_numpy()
    penalty = np.diag([0, 1, 1, 1, 1]) * 1e-5

    def compute_loss(weights):
        logits = features @ weights
        return (
            np.mean(np.logaddexp(0, logits) - labels * logits)
            + weights @ penalty @ weights
        )

    optimal_weights = np.zeros(5)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ optimal_weights))
        hessian = (features.T * probs * (1 - probs)) @ features / len(
            features
        ) + 2 * penalty
        optimal_weights -= np.linalg.solve(
            hessian,
            features.T @ (probs - labels) / len(features)
            + 2 * penalty @ optimal_weights,
        )
    actual = models.learn_score_weights(spark, season).toPandas().set_index("term")
    assert set(zip(actual["examples"], actual["positives"])) == {
        (len(features), labels.sum())
    }
    assert compute_loss(
        actual["weight"][["intercept", *SCORE_TERMS]].to_numpy()
    ) <= 1.001 * compute_loss(optimal_weights)


def test_saved_weights_load_unless_training_had_no_positives(spark, tmp_path):
    terms_schema = ", ".join(f"{term} double" for term in SCORE_TERMS)
    examples = [("near", ["near"], 0.9, 0.5, 5, 1), ("far", ["near"], 0.1, 0.5, 5, 1)]
    candidates_df = make_df(
        spark, f"champion string, adopted array<string>, {terms_schema}", examples
    )
    score_weights.fit_score_weights(candidates_df, str(tmp_path), penalty=0.1)
    assert score_weights.load_weights(spark, str(tmp_path)).similarity > 0
    weights_df = score_weights.fit_score_weights(
        candidates_df.where("champion = 'far'"), str(tmp_path)
    )
    assert rows(weights_df.drop("term")) == [(None, 1, 0)] * 5
    with pytest.raises(ValueError):
        score_weights.load_weights(spark, str(tmp_path))


def test_latent_factors_recommend_three_unplayed_champions(spark, season):
    training = stated("early_history", season)[["player_id", "champion"]]
    recommendations = (
        models.recommend_latent_factors(spark, season).toPandas().sort_values("rank")
    )
    distinct_counts = recommendations.groupby("player_id")["champion"].nunique()
    assert distinct_counts.to_dict() == dict.fromkeys(training["player_id"], 3)
    assert recommendations.merge(training).empty and set(
        recommendations["champion"]
    ) <= set(training["champion"])
    assert recommendations.groupby("player_id")["score"].is_monotonic_decreasing.all()


def test_latent_factors_are_competitive_with_popularity_baseline(spark, shared_tables):
    training = stated("early_history", shared_tables)[
        ["player_id", "champion"]
    ].drop_duplicates()
    holdout = stated("later_champions", shared_tables)[
        ["player_id", "champion"]
    ].drop_duplicates()
    player_counts = (
        training.groupby("champion").size().sort_values(ascending=False, kind="stable")
    )
    baseline = [
        (player, name)
        for player, pool in training.groupby("player_id")["champion"]
        for name in player_counts.index.drop(pool)[:3]
    ]
    assert len(set(training["player_id"]) & set(holdout["player_id"])) >= 300
    hits = len(
        models.recommend_latent_factors(spark, shared_tables).toPandas().merge(holdout)
    )
    assert (
        hits
        >= 0.8 * len(set(baseline) & set(holdout.itertuples(index=False, name=None)))
        > 0
    )


def test_latent_factors_recover_held_out_champion_from_same_cluster(spark, tmp_path):
    pools = {
        f"p{n}": [f"c{n % 5}{item}" for item in Random(n).sample(range(8), 6)]
        for n in range(200)
    }
    plays = [(player, name) for player, pool in pools.items() for name in pool[1:]]
    plays += [
        ("nearly all", f"c{cluster}{item}") for cluster in range(5) for item in range(8)
    ][1:]
    recommendations = rows(
        LatentFactorModel.train(make_df(spark, PLAYS_SCHEMA, plays), str(tmp_path))
        .recommend()
        .drop("score")
    )
    # A popularity baseline would have a hit rate of about 1 in 12.
    assert sum(
        name == pools[player][0] for player, _, name in recommendations[1:]
    ) > 0.8 * len(pools)
    assert recommendations[0] == ("nearly all", 1, "c00")
    retrained_model = LatentFactorModel.train(
        make_df(spark, PLAYS_SCHEMA, plays[::-1]), str(tmp_path)
    )
    assert (
        rows(retrained_model.recommend(batch_size=20).drop("score")) == recommendations
    )


def test_playstyle_clusters_converge_with_cost_close_to_kmeans_restarts(spark, season):
    points = (
        stated("player_profiles", season)
        .set_index("player_id")[list(FEATURES)]
        .dropna()
    )
    actual = (
        models.playstyle_clusters(spark, season)
        .toPandas()
        .set_index("player_id")
        .loc[points.index]
    )
    centers = actual.groupby("cluster").first().filter(like="center_").to_numpy()

    def compute_distances(centroids):
        return np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)

    def compute_kmeans_cost(seed):
        centroids = points.sample(6, random_state=seed).to_numpy()
        for _ in range(50):
            centroids = (
                points.groupby(compute_distances(centroids).argmin(axis=1))
                .mean()
                .to_numpy()
            )
        return np.square(compute_distances(centroids).min(axis=1)).sum()

    assert sorted(set(actual["cluster"])) == list(range(6))
    np.testing.assert_allclose(
        actual["distance"], compute_distances(centers).min(axis=1), atol=1e-9
    )
    assert (
        np.linalg.norm(points.groupby(actual["cluster"]).mean() - centers, axis=1).max()
        <= 0.05
    )
    assert np.square(actual["distance"]).sum() <= 1.15 * min(
        map(compute_kmeans_cost, range(10))
    )


def test_single_outlier_gets_its_own_cluster(spark):
    feature_sql = "if(id = 0, 900, id % 5 * 20 + id / 50000)"
    points_df = spark.range(5_000).selectExpr(
        *[f"double({feature_sql}) AS {name}" for name in FEATURES]
    )
    assert sorted(playstyles.fit_centers(points_df)[:, 0].round()) == [
        0,
        20,
        40,
        60,
        80,
        900,
    ]


def test_saves_one_center_per_distinct_profile_when_fewer_than_k(spark, tmp_path):
    points_df = spark.range(30).selectExpr(
        *[f"double(id % 2) AS {name}" for name in FEATURES]
    )
    playstyles.save_centers(spark, playstyles.fit_centers(points_df), str(tmp_path))
    assert sorted(playstyles.load_centers(spark, str(tmp_path)).tolist()) == [
        [0] * 4,
        [1] * 4,
    ]


def test_draft_model_predicts_held_out_matches(spark, season):
    def is_complete(match_picks):
        team_sizes = (
            match_picks.dropna(subset="champion")
            .groupby(["team", "win"])
            .size()
            .to_dict()
        )
        return len(match_picks) == 10 and team_sizes in [
            {(100, won): 5, (200, not won): 5} for won in (True, False)
        ]

    holdout = stated("flatten_picks", season).query(
        "game_mode == 'RANKED' and match_ts >= @CUTOFF"
    )
    first_team = holdout.groupby("match_id").filter(is_complete).query("team == 100")
    predictions = models.draft_win_model(spark, season).toPandas()
    expected_outcomes = set(zip(first_team["match_id"], first_team["win"]))
    assert sorted(zip(predictions["match_id"], predictions["won"])) == sorted(
        expected_outcomes
    )
    positive_probs = predictions["probability"][predictions["won"]].to_numpy()
    negative_probs = predictions["probability"][~predictions["won"]].to_numpy()
    assert (positive_probs[:, None] > negative_probs).mean() > 0.65
    assert -np.log([*positive_probs, *(1 - negative_probs)]).mean() < np.log(2)


def test_saved_draft_model_predicts_even_odds_unless_trained_on_both_classes(
    spark, tmp_path
):
    drafts_df = make_df(
        spark, DRAFTS_SCHEMA, [(["a"], ["b"], True), (["b"], ["a"], False)] * 50
    )
    test_df = make_df(spark, DRAFTS_SCHEMA, [(["a"], ["new"], True)])
    for train_df, lower_bound, upper_bound in [
        (drafts_df.where("won"), 0.5, 0.5),
        (drafts_df, 0.55, 0.99),
    ]:
        draft.train(train_df, str(tmp_path))
        ((probability,),) = rows(
            draft.predict(draft.load(spark, str(tmp_path)), test_df), "probability"
        )
        assert lower_bound <= probability <= upper_bound


def test_role_imputation_beats_per_champion_mode_baseline(spark, season):
    picks = stated("flatten_picks", season)
    is_training = (picks["match_ts"] < CUTOFF) & picks["role"].notna()
    baseline_roles = (
        picks[is_training]
        .groupby("champion")["role"]
        .agg(lambda champion_roles: champion_roles.mode()[0])
    )
    predictions = models.impute_roles(spark, season).toPandas()
    assert (
        len(predictions)
        == len(predictions.merge(picks[~is_training]))
        == sum(~is_training)
    )
    assert set(predictions["predicted_role"]) <= set(picks["role"][is_training])
    labeled = predictions.merge(picks).dropna(subset="role")
    assert sum(labeled["predicted_role"] == labeled["role"]) > sum(
        labeled["champion"].map(baseline_roles) == labeled["role"]
    )


def test_pick_without_features_falls_back_to_most_common_role(spark):
    counters_schema = ", ".join(f"{name} int" for name in ("duration", *COUNTERS))
    labeled_rows = [
        ("a", "TOP", *[5] * 8),
        (None, "TOP", *[None] * 8),
        ("b", "JUNGLE", *[9] * 8),
    ]
    picks_df = make_df(
        spark,
        f"champion string, role string, {counters_schema}",
        [*labeled_rows, ("new", *[None] * 9)],
    )
    unlabeled_df = picks_df.where("role IS NULL")
    assert rows(
        roles.predict(roles.train(picks_df), unlabeled_df), "predicted_role"
    ) == [("TOP",)]
    assert rows(
        roles.predict(roles.train(unlabeled_df), unlabeled_df), "predicted_role"
    ) == [(None,)]


def test_embeddings_recover_style_of_champions_without_catalog_features(spark, season):
    actual = models.champion_embeddings(spark, season).toPandas().set_index("champion")
    for champion_index in (planted.UNLISTED, planted.BLANK):
        row = actual.loc[planted.champion_name(champion_index)]
        assert row["estimated"] and row[list(STYLES)].astype(
            float
        ).idxmax() == planted.get_style(champion_index)
    catalog = stated("sink_catalog_csv", season).set_index("champion")
    catalog_features = catalog[list(FEATURES)].dropna().query("attack > 0")
    assert (actual.loc[catalog_features.index, list(FEATURES)] == catalog_features).all(
        axis=None
    )
    assert not actual["estimated"][[*catalog_features.index, "Retired"]].any()


def test_embeddings_keep_rare_contexts_when_contexts_outnumber_folds(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "CONTEXT_FOLDS", 16)
    common_rows = [
        (f"p{n}", step, f"common{(n + step) % 40}")
        for n in range(40)
        for step in range(6)
    ]
    rare_rows = [(name, step, f"{name}{step}") for name in "abc" for step in range(2)]
    picks_df = make_df(
        spark,
        "player_id string, match_ts int, champion string",
        common_rows + rare_rows,
    )
    ranked_picks_df = picks_df.selectExpr(
        "*", "match_ts AS match_id", "'RANKED' AS game_mode"
    )
    vectors = collect_as_dict(
        embeddings.fit_champion_embeddings(ranked_picks_df), "champion", "vector"
    )
    assert np.ptp([vectors[f"{name}0"] for name in "abc"], axis=0).max() > 0.05


def test_grid_search_metrics_match_reference_backtest(spark, season):
    results_df = models.tune_recommender(spark, season)
    assert results_df.count() == 24
    ((best_hits,),) = rows(results_df.where("is_best"), "hits")
    assert best_hits == results_df.agg(F.max("hits")).first()[0] > 0

    totals_df = results_df.selectExpr(
        "*", "players + holdout_players AS judged", "hits + holdout_hits AS taken"
    )
    defaults_df = totals_df.where("history_length = 50 AND min_games = 100")
    adopted = stated("later_champions", season).merge(
        stated("early_history", season), "left", indicator=True
    )
    adopted = adopted.query("_merge == 'left_only'")[["player_id", "champion"]]
    role_counts = (
        stated("early_history", season)
        .groupby(["player_id", "role"], dropna=False)
        .size()
    )
    main_roles = (
        role_counts.sort_values(ascending=False, kind="stable")
        .groupby("player_id")
        .head(1)
        .reset_index()
    )
    candidates = stated("early_candidates", season)
    for row in defaults_df.collect():
        eligible = candidates.merge(main_roles) if row.role_count == 1 else candidates
        negated_score = -sum(
            row[f"{term}_weight"] * eligible[term] for term in SCORE_TERMS
        )
        ranked = eligible.assign(loss=negated_score).sort_values(
            ["loss", "champion", "role"]
        )
        top_candidates = ranked.groupby("player_id").head(3)
        assert row.judged == adopted["player_id"].nunique()
        assert row.taken == top_candidates.merge(adopted)["player_id"].nunique()


@pytest.mark.parametrize(
    "query",
    [
        models.player_ratings,
        models.meta_by_rating,
        models.champion_strength,
        models.champion_switch_rank,
        models.recommend_latent_factors,
        models.playstyle_clusters,
        models.draft_win_model,
        models.champion_embeddings,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
