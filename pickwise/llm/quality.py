"""A quality classifier: kernel ridge regression on document statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each task accumulates the normal
equations for its rows, so training uses every labeled row and solves only one small linear system. Isotonic
regression, fitted on leave-one-out scores, then maps ridge scores to the probability that a document is high quality.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, coalesce, col, lit, stddev_pop

from pickwise.llm.arrays import (
    SLICE_ROWS,
    Batches,
    from_matrix,
    map_texts,
    find_run_bounds,
    sum_vectors,
    to_matrix,
)
from pickwise.llm.words import WordIndex, to_utf8_bytes
from pickwise.operators.joins import join_lookup
from pickwise.sources.scratch import materialize

# Byte classes whose relative frequencies are included in the text statistics.
_BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    *_BYTE_CLASSES,
    *(
        "short_words",
        "wordless_marks",
        "stutters",
        "repeated_words",
        "top_word",
        "repeated_trigrams",
    ),
    *("repeated_lines", "word_count", "word_length", "line_length"),
)
# Bin width of the ridge score histogram used for calibration. Scores are clipped to [-1, 2].
_SCORE_STEP = 0.001
# Lower bound on the standard deviation, so that standardization does not amplify near-constant statistics.
_MIN_SPREAD = 0.05


def compute_text_statistics(text: str | Column = "text") -> Column:
    """Compute the `STATISTICS` of the full text as an array: square roots of ratios, then log-scaled sizes.

    No word lists are used, so the statistics are language-agnostic. Null and empty texts return all zeros.
    """
    return map_texts(
        coalesce(text, lit("")), _compute_batch_statistics, "array<double>"
    )


@dataclass(frozen=True)
class QualityModel:
    """Fitted Fourier feature map (`features`), ridge `weights`, intercept (`prior`) and calibration curve."""

    features: Callable[[np.ndarray], np.ndarray]
    weights: np.ndarray
    prior: float
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, stats_col: str | Column) -> Column:
        """Return the probability that a text is high quality, given its `compute_text_statistics` output."""

        def predict_proba(stats: pa.Array) -> pa.Array:
            # Unlike matmul, einsum sums in a fixed order, so scores do not depend on the other rows in the batch.
            raw_scores = [
                np.einsum("rf,f->r", self.features(part), self.weights)
                for part in _parts(to_matrix(stats))
            ]
            return pa.array(
                np.interp(
                    self.prior + np.concatenate(raw_scores),
                    self.ridge_scores,
                    self.probabilities,
                )
            )

        return arrow_udf(predict_proba, "double")(stats_col)


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    features: int = 512,
    bandwidth: float = 1.5,
    penalty: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all (`doc_id`, `statistics`) rows of `stats_df` that have a `quality` of 0 or 1 in `labels`.

    The kernel width is `bandwidth` times the typical norm of the standardized statistics. Null ids and null labels
    are skipped, multiple labels per id are averaged, duplicate documents count once per occurrence, and other
    columns are ignored. If all labels are equal, the model always predicts that value; with no labels, it predicts 1.
    """
    mean_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    examples = join_lookup(
        stats_df.select("doc_id", "statistics"), mean_labels, ["doc_id"]
    )
    examples = materialize(examples.select("statistics", "label"), "quality-examples")
    stat_cols = [col("statistics")[i] for i in range(len(STATISTICS))]
    prior, means, stddevs = examples.agg(
        avg("label"), array(*map(avg, stat_cols)), array(*map(stddev_pop, stat_cols))
    ).first()
    if prior is None:
        return QualityModel(
            np.zeros_like, np.zeros(len(STATISTICS)), 1.0, np.ones(1), np.ones(1)
        )
    length_scales = (
        np.maximum(stddevs, _MIN_SPREAD) * bandwidth * len(STATISTICS) ** 0.5
    )
    feature_map = build_fourier_feature_map(
        np.array(means), length_scales, features, seed
    )

    def compute_normal_equations(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            feature_batches = _iter_feature_batches([batch], feature_map)
            yield from enumerate(
                sum(x.T @ np.column_stack([x, y - prior]) for x, y in feature_batches)
            )

    normal_equations = to_matrix(
        sum_vectors(examples, compute_normal_equations, "long")
        .toArrow()
        .sort_by("key")["vector"]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(normal_equations[:, :-1])
    inverse = eigenvectors / (eigenvalues.clip(0) + penalty) @ eigenvectors.T
    weights = inverse @ normal_equations[:, -1]

    def compute_leave_one_out_scores(batches: Batches) -> Batches:
        for x, y in _iter_feature_batches(batches, feature_map):
            leverage = ((x @ inverse) * x).sum(axis=1)
            residuals = (y - prior - x @ weights) / (1 - leverage)
            yield pa.record_batch(
                {"step": np.rint((y - residuals).clip(-1, 2) / _SCORE_STEP), "label": y}
            )

    grouped_scores = examples.mapInArrow(
        compute_leave_one_out_scores, "step double, label double"
    ).groupBy("step")
    score_bins, label_sums, counts = np.array(
        sorted(grouped_scores.agg(F.sum("label"), F.count("*")).collect())
    ).T
    return QualityModel(
        feature_map,
        weights,
        prior,
        *fit_isotonic_curve(score_bins * _SCORE_STEP, label_sums, counts)
    )


def build_fourier_feature_map(
    center: np.ndarray, length_scales: np.ndarray, num_features: int, seed: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a random Fourier feature map whose dot products approximate exp(-|(x - y) / length_scales|^2 / 2)."""
    rng = np.random.default_rng(seed)
    frequencies = (
        rng.standard_normal((len(center), num_features)) / length_scales[:, None]
    )
    phases = rng.uniform(0, 2 * np.pi, num_features)
    return (
        lambda rows: np.cos(np.einsum("rs,sf->rf", rows - center, frequencies) + phases)
        * (2 / num_features) ** 0.5
    )


def fit_isotonic_curve(
    scores: np.ndarray, label_sums: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots of the isotonic fit to `label_sums / counts` at sorted `scores`, by pooling adjacent violators."""
    pools = []
    for score, total, count in zip(scores, label_sums, counts):
        min_score = score
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            min_score, _, pooled_total, pooled_count = pools.pop()
            total, count = total + pooled_total, count + pooled_count
        pools.append((min_score, score, total, count))
    knots = {
        bound: total / count for *bounds, total, count in pools for bound in bounds
    }
    return np.array(list(knots)), np.array(list(knots.values())).clip(0, 1)


def _parts(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(SLICE_ROWS, len(rows), SLICE_ROWS))


def _iter_feature_batches(
    batches: Iterable[pa.RecordBatch], feature_map: Callable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        yield from zip(
            map(feature_map, _parts(to_matrix(batch["statistics"]))),
            _parts(batch["label"].to_numpy()),
        )


def _compute_batch_statistics(column: pa.Array) -> pa.Array:
    texts = to_utf8_bytes(column)
    words = WordIndex(texts)
    lines_per_text = [[line for line in text.splitlines() if line] for text in texts]
    line_counts = np.array([len(lines) for lines in lines_per_text])
    duplicate_line_ratio = _safe_divide(
        line_counts - [len(set(lines)) for lines in lines_per_text], line_counts
    )
    ratios = np.column_stack(
        [*_byte_class_ratios(words), *_word_ratios(words), duplicate_line_ratio]
    )
    sizes = [
        words.counts,
        _safe_divide(np.diff(words.offsets) - 1, words.counts),
        _safe_divide(words.counts, line_counts),
    ]
    return from_matrix(np.hstack([np.sqrt(ratios), np.log1p(np.column_stack(sizes))]))


def _byte_class_ratios(words: WordIndex) -> list[np.ndarray]:
    sizes = np.diff(words.offsets)
    flat_indices = (
        np.repeat(np.arange(len(sizes)) * 256, sizes)
        + words.data[words.offsets[0] : words.offsets[-1]]
    )
    counts = np.bincount(flat_indices, minlength=len(sizes) * 256).reshape(-1, 256)
    return [
        _safe_divide(counts[:, list(byte_class)].sum(axis=1), sizes - 1)
        for byte_class in _BYTE_CLASSES.values()
    ]


def _word_ratios(words: WordIndex) -> list[np.ndarray]:
    num_texts = len(words.counts)
    hashes = words.hashes()
    text_indices = np.repeat(np.arange(num_texts), words.counts)
    lengths = words.stops - words.starts
    is_symbol_byte = np.array(
        [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
    )
    is_symbol_word = (
        is_symbol_byte[words.data[words.starts]]
        & is_symbol_byte[words.data[words.stops - 1]]
    )
    is_consecutive_repeat = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    word_text_indices, word_freqs = _count_hashes_per_text(text_indices, hashes)
    trigram_text_indices, trigram_freqs = _count_hashes_per_text(
        *words.shingles(hashes, 3)
    )
    top_word_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_repeats, word_text_indices, word_freqs - 1)
    counts = [
        np.bincount(
            text_indices[(lengths <= 3) & ~is_symbol_word], minlength=num_texts
        ),
        np.bincount(text_indices[is_symbol_word], minlength=num_texts),
        np.bincount(text_indices[1:][is_consecutive_repeat], minlength=num_texts),
        np.bincount(word_text_indices, word_freqs - 1, num_texts),
        top_word_repeats,
        np.bincount(trigram_text_indices, trigram_freqs - 1, num_texts),
    ]
    return [_safe_divide(count, words.counts) for count in counts]


def _count_hashes_per_text(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    packed_keys = np.sort(text_indices << 48 | (hashes >> 16).astype(np.int64))
    starts, stops = find_run_bounds(packed_keys)
    return packed_keys[starts] >> 48, stops - starts


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
