"""Tests for the language and quality classifiers: numerical correctness, held-out accuracy and edge cases."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pickwise.llm import language, quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_edge_case_rows,
    make_documents,
    make_junk,
    make_prose,
    with_conflicting_columns,
)


def make_labeled_documents(spark, num_partitions: int = 3):
    labeled = [
        (lang, make_prose(seed, 80, lang)) for lang in SYLLABLES for seed in range(10)
    ]
    labeled += [
        labeled[0],
        (None, make_prose(1)),
        ("north", None),
        ("mute", "123"),
        ("mute", ""),
    ]
    rows = [(None, text) for _, text in labeled]
    return with_conflicting_columns(
        make_documents(spark, rows, num_partitions, lang=[lang for lang, _ in labeled]),
        "key",
        "vector",
    )


class TestLanguage:
    def test_profile_is_weighted_sum_of_trigram_vectors(self):
        texts = [text or "" for text in EDGE_CASE_TEXTS] + [
            make_prose(1, 2_000),
            make_prose(2, 300, "east"),
        ]
        for text, profile in zip(
            texts, language.sum_trigram_profiles(texts, np.arange(len(texts)), 128)
        ):
            normalized = "".join(
                character.lower()[0] if character.isalpha() else " "
                for character in text
            )
            expected = np.zeros(128)
            for trigram, count in Counter(
                re.findall(r"(?=(.\S.))", f" {normalized} ")
            ).items():
                a, b, c = 1 - 2 * language.letter_vectors(
                    np.array([*map(ord, trigram)]), 128
                ).astype(int)
                expected += math.isqrt(count) * np.roll(a, 2) * np.roll(b, 1) * c
            assert profile.tolist() == expected.tolist()

    def test_identifies_language_of_unseen_texts(self, spark):
        model = language.fit_language_model(make_labeled_documents(spark))
        assert model.languages == ("east", "north", "south")
        assert (
            model.prototypes
            == language.fit_language_model(make_labeled_documents(spark, 1)).prototypes
        ).all()
        cases = [
            (lang, make_prose(100 + size, size, lang))
            for lang in SYLLABLES
            for size in (4, 40, 200_000)
        ]
        cases += [("und", text) for text in (None, "", " \n", "123 ... 😀")]
        df = spark.createDataFrame(cases, "lang string, text string")
        for lang, prediction, is_accepted in df.select(
            "lang", model.identify(), model.accepts()
        ).collect():
            assert (prediction.lang, is_accepted) == (lang, lang != "und")
            assert 0 < prediction.score <= 1 if is_accepted else prediction.score == 0

    def test_rejects_unknown_script_and_breaks_ties_alphabetically(self, spark):
        duplicate_docs = make_documents(
            spark, [(1, make_prose(1)), (2, make_prose(1))], lang=["b", "a"]
        )
        model = language.fit_language_model(duplicate_docs)
        accepts_greek = model.accepts(lit("αυτό είναι ένα άλλο αλφάβητο"))
        accepts_short = model.accepts(lit("Q."))
        assert set(
            duplicate_docs.select(
                model.identify()["lang"], accepts_greek, accepts_short
            ).collect()
        ) == {("a", False, True)}

    def test_empty_training_set_predicts_undetermined(self, spark):
        model = language.fit_language_model(make_labeled_documents(spark).limit(0))
        actual = make_documents(spark, [(1, "word"), (2, "42")]).select(
            "doc_id", model.identify(), model.accepts()
        )
        assert sorted(actual.collect()) == [
            (1, ("und", 0), True),
            (2, ("und", 0), False),
        ]

    def test_raises_on_too_many_distinct_labels(self, spark, monkeypatch):
        monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
        with pytest.raises(ValueError, match="different values"):
            language.fit_language_model(make_labeled_documents(spark))

    def test_held_out_accuracy(self, spark, shared_tables):
        ground_truth = queries.read_table(spark, shared_tables, "documents")
        holdout_df = (
            queries.document_languages(spark, shared_tables)
            .filter("held_out")
            .join(ground_truth, "doc_id")
        )
        assert holdout_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def fit_on(spark, texts: list, labels: list[tuple]) -> quality.QualityModel:
    features_df = make_documents(spark, list(enumerate(texts))).withColumn(
        "statistics", quality.compute_text_statistics()
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    return quality.fit_quality_model(
        with_conflicting_columns(features_df, "label", "quality"),
        with_conflicting_columns(labels_df, "statistics"),
    )


def score_texts(
    spark, model: quality.QualityModel, texts: list, num_partitions: int = 3
) -> list[float]:
    docs = make_documents(spark, list(enumerate(texts)), num_partitions)
    return [
        score
        for _, score in sorted(
            docs.select(
                "doc_id", model.score(quality.compute_text_statistics())
            ).collect()
        )
    ]


class TestQuality:
    def test_computes_statistics_for_short_text(self, spark):
        # Synthetic text with 8 words on 3 lines.
        text = "Go go go\nné 42 |\nné 42"
        stats_columns = [
            quality.compute_text_statistics(lit(value).cast("string"))
            for value in (text, None)
        ]
        actual = spark.range(1).select(*stats_columns).first()
        num_bytes = len(text.encode())
        ratios = [
            1 / num_bytes,
            4 / num_bytes,
            0,
            0,
            1 / num_bytes,
            4 / num_bytes,
            7 / 8,
            1 / 8,
            1 / 8,
            3 / 8,
            1 / 8,
            0,
            0,
        ]
        assert actual[0] == pytest.approx(
            [*np.sqrt(ratios), *np.log1p([8, num_bytes / 8, 8 / 3])]
        )
        assert actual[1] == [0] * len(quality.STATISTICS)

    def test_fourier_features_approximate_gaussian_kernel(self):
        samples = np.random.default_rng(1).standard_normal((20, 3))
        features = quality.build_fourier_feature_map(
            np.ones(3), np.full(3, 2.0), 20_000, seed=0
        )(samples)
        kernel = np.exp(-(((samples[:, None] - samples) / 2) ** 2).sum(axis=2) / 2)
        assert features @ features.T == pytest.approx(kernel, abs=0.03)

    def test_isotonic_curve_pools_adjacent_violators(self):
        knots, values = quality.fit_isotonic_curve(
            np.arange(5.0), np.array([0, 2, 1, 0, 3]), np.array([1, 2, 2, 2, 3])
        )
        assert np.interp([-1, 0.5, 1, 2, 3, 9], knots, values).tolist() == [
            0,
            0.25,
            0.5,
            0.5,
            0.5,
            1,
        ]

    def test_separates_junk_from_prose(self, spark):
        texts = [
            (
                make_prose(seed, 20 + 3 * seed)
                if seed % 4
                else make_junk(seed, 20 + 3 * seed)
            )
            for seed in range(120)
        ]
        labels = [(seed, int(seed % 4 > 0)) for seed in range(120)] + [
            (1, 1),
            (2, None),
            (None, 0),
            (999, 0),
        ]
        model = fit_on(spark, texts, labels)
        assert (
            min(
                score_texts(
                    spark, model, [make_prose(seed) for seed in range(500, 530)]
                )
            )
            > 0.7
        )
        assert (
            max(
                score_texts(spark, model, [make_junk(seed) for seed in range(500, 530)])
            )
            < 0.3
        )
        edge_cases = [text for _, text in make_edge_case_rows(300_000)]
        assert all(0 <= score <= 1 for score in score_texts(spark, model, edge_cases))
        assert score_texts(spark, model, edge_cases, 1) == score_texts(
            spark, model, edge_cases, 7
        )

    @pytest.mark.parametrize(
        ("labels", "expected"), [([], 1), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1)]
    )
    def test_too_few_labels_yield_constant_score(self, spark, labels, expected):
        assert (
            score_texts(
                spark, fit_on(spark, ["one", None], labels), [make_prose(1), "", None]
            )
            == [expected] * 3
        )

    def test_held_out_accuracy(self, spark, shared_tables):
        ground_truth = queries.read_table(spark, shared_tables, "labels")
        holdout_df = (
            queries.quality_scores(spark, shared_tables)
            .filter("held_out")
            .join(ground_truth, "doc_id")
        )
        metrics = holdout_df.selectExpr(
            "avg(int(predicted = quality))", "avg(pow(score - quality, 2))"
        )
        accuracy, mean_squared_error = metrics.first()
        assert accuracy > 0.96
        assert mean_squared_error < 0.03


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    texts = [
        (
            make_prose(seed, 60, ["north", "south"][seed % 2])
            if seed % 5
            else make_junk(seed)
        )
        for seed in range(60)
    ]
    docs = make_documents(spark, list(enumerate(texts)), 1).withColumn(
        "held_out", queries.is_holdout()
    )
    results = []
    for name, flip_condition in (("true", "false"), ("flipped", "held_out")):
        folder = f"{tmp_path}/{name}"
        lang_expr = f"if({flip_condition}, 'x', string(doc_id % 2)) AS lang"
        quality_expr = f"int((doc_id % 5 > 0) <> {flip_condition}) AS quality"
        docs.selectExpr("doc_id", "text", lang_expr).write.parquet(
            f"{folder}/documents.parquet"
        )
        docs.selectExpr("doc_id", quality_expr).write.parquet(
            f"{folder}/labels.parquet"
        )
        model_queries = queries.document_languages, queries.quality_scores
        results.append(
            [sorted(query(spark, folder).collect()) for query in model_queries]
        )
    assert results[0] == results[1]
