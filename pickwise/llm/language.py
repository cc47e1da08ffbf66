"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random bipolar (+1/-1) vector. A trigram vector is the elementwise product (binding) of
its letter vectors, each rotated according to its position. A text's profile is the sum (bundling) of its trigram
vectors, and a language's prototype is the sum of its texts' profiles. The predicted language is the one whose
prototype has the highest cosine similarity to the profile.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length

from pickwise.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    map_texts,
    mix64,
    find_run_bounds,
    sum_vectors,
    rebatch_by_text_size,
    to_matrix,
)
from pickwise.llm.documents import sanitize_text

UNDETERMINED = "und"
# Prototypes are serialized with every task, so label columns with more distinct values than this are rejected.
MAX_LANGUAGES = 2_000

_NGRAM_SIZE = 3
_NGRAMS_PER_STEP = 512
_PART_CHARS = 1 << 20
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with sorted `languages` and one unit-norm row of `prototypes` per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, text: str | Column = "text") -> Column:
        """Return a struct of the predicted `lang` for the full text and its cosine similarity `score`, in [0, 1].

        Ties resolve to the first language. Null texts and texts without letters return `und` with a score of 0,
        as do all texts if the model has no languages.
        """
        return map_texts(
            sanitize_text(text), self._identify, "struct<lang: string, score: double>"
        )

    def accepts(
        self, text: str | Column = "text", deviations: float = 3.0, min_chars: int = 20
    ) -> Column:
        """Return whether a text matches any known language better than chance.

        The cosine similarity of unrelated vectors has a standard deviation of 1 / sqrt(dimensions), and the score
        must exceed `deviations` times that. Texts shorter than `min_chars` carry too little signal, so they only
        need to contain a letter. If the model has no languages, any text containing a letter is accepted.
        """
        has_letter = sanitize_text(text).rlike(r"\p{L}")
        if not self.languages:
            return has_letter
        exceeds_threshold = (
            self.identify(text)["score"] > deviations / self.prototypes.shape[1] ** 0.5
        )
        return exceeds_threshold | (
            (length(sanitize_text(text)) < min_chars) & has_letter
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        profiles = sum_trigram_profiles(
            texts.to_pylist(), np.arange(len(texts)), self.prototypes.shape[1]
        )
        norms = np.linalg.norm(profiles, axis=1)
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            is_nonzero = norms > 0
            # Unlike matmul, einsum sums in a fixed order, so scores do not depend on the other texts in the batch.
            cosines = (
                np.einsum("td,ld->tl", profiles[is_nonzero], self.prototypes)
                / norms[is_nonzero, None]
            )
            lang_indices[is_nonzero], scores[is_nonzero] = cosines.argmax(
                axis=1
            ), cosines.max(axis=1).clip(0, 1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang", "score"]
        )


def fit_language_model(examples: DataFrame, dimensions: int = 2_048) -> LanguageModel:
    """Fit one prototype per `lang` from the full `text` of every row, without shuffling any text.

    Rows with a null language or no letters are skipped, and duplicate rows count once per occurrence. Other
    columns are ignored, and empty input returns a model with no languages. All sums are integer-valued, so
    the model does not depend on how the rows are partitioned.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def sum_profiles_by_language(batches: Batches) -> Iterator[tuple[str, np.ndarray]]:
        for batch in rebatch_by_text_size(batches):
            labels = batch["lang"].dictionary_encode()
            sums = sum_trigram_profiles(
                batch["text"].to_pylist(), labels.indices.to_numpy(), dimensions
            )
            yield from zip(labels.dictionary.to_pylist(), sums)

    labeled_df = examples.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    totals = sum_vectors(
        labeled_df.filter("lang IS NOT NULL"), sum_profiles_by_language, "string"
    )
    totals = (
        totals.filter("exists(vector, total -> total <> 0)")
        .orderBy("key")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    sums = to_matrix(totals["vector"]) if len(totals) else np.zeros((0, dimensions))
    return LanguageModel(
        tuple(totals["key"].to_pylist()),
        sums / np.linalg.norm(sums, axis=1, keepdims=True),
    )


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a deterministic random bit vector for each code point, where 1 encodes -1 and 0 encodes +1."""
    num_lanes = dimensions // 64
    seeds = (code_points[:, None] * num_lanes + np.arange(num_lanes)).astype(np.uint64)
    return np.unpackbits(mix64(seeds * GOLDEN_RATIO_64).view(np.uint8), axis=1)


def sum_trigram_profiles(
    texts: list[str], group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the trigram profiles of the texts in each group.

    A trigram that occurs n times in a text has weight floor(sqrt(n)), so repeated phrases do not dominate. A single
    text longer than `_PART_CHARS` characters is processed in chunks to bound memory use.
    """
    if len(texts) == 1 and len(texts[0]) > _PART_CHARS:
        starts = range(0, len(texts[0]), _PART_CHARS)
        return sum(
            sum_trigram_profiles(
                [texts[0][start : start + _PART_CHARS]], group_ids, dimensions
            )
            for start in starts
        )
    alphabet, trigrams, text_indices, counts = _count_trigrams(texts)
    vectors = letter_vectors(alphabet, dimensions)
    rotated = [
        np.packbits(np.roll(vectors, _NGRAM_SIZE - 1 - pos, axis=1), axis=1)
        for pos in range(_NGRAM_SIZE)
    ]
    starts, stops = find_run_bounds(trigrams)
    sums = np.zeros((group_ids.max() + 1, dimensions))
    for offset in range(0, len(starts), _NGRAMS_PER_STEP):
        run_starts = starts[offset : offset + _NGRAMS_PER_STEP]
        run_stops = stops[offset : offset + _NGRAMS_PER_STEP]
        letters = np.unravel_index(trigrams[run_starts], [len(alphabet)] * _NGRAM_SIZE)
        # In the bit encoding, multiplying signs is equivalent to XOR.
        trigram_bits = np.bitwise_xor.reduce(
            [rotated[pos][letters[pos]] for pos in range(_NGRAM_SIZE)]
        )
        rows = slice(run_starts[0], run_stops[-1])
        flat_indices = group_ids[text_indices[rows]] * len(run_starts) + np.repeat(
            np.arange(len(run_starts)), run_stops - run_starts
        )
        weights = np.bincount(
            flat_indices, np.floor(np.sqrt(counts[rows])), len(sums) * len(run_starts)
        )
        signs = (1 - 2 * np.unpackbits(trigram_bits, axis=1).view(np.int8)).astype(
            np.float32
        )
        sums += weights.reshape(len(sums), -1).astype(np.float32) @ signs
    return sums


def _count_trigrams(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Return the alphabet and parallel arrays of trigram, text index and count, sorted by trigram.

    Letters are lowercased. Each run of non-letters and each text boundary is normalized to a single space.
    """
    code_points = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), "<u4")
    distinct_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(character.lower()[0]) if character.isalpha() else _SPACE
        for character in map(chr, distinct_points)
    ]
    # The space sorts before all letters, so it is symbol 0.
    alphabet, symbol_indices = np.unique(normalized, return_inverse=True)
    symbol_lookup = np.zeros(distinct_points[-1] + 1, np.int64)
    symbol_lookup[distinct_points] = symbol_indices
    symbols = symbol_lookup[code_points]
    keep_indices = np.flatnonzero(np.append(True, (symbols[1:] | symbols[:-1]) > 0))
    symbols = symbols[keep_indices]
    text_starts = np.searchsorted(
        keep_indices, np.cumsum([1, *(len(text) + 1 for text in texts)])
    )
    text_indices = np.repeat(np.arange(len(texts)), np.diff(text_starts))[
        : max(len(symbols) - 2, 0)
    ]
    trigrams = (symbols[:-2] * len(alphabet) + symbols[1:-1]) * len(alphabet) + symbols[
        2:
    ]
    # Drop trigrams centered on a space so that none spans two texts.
    packed_keys = np.sort((trigrams * len(texts) + text_indices)[symbols[1:-1] > 0])
    starts, stops = find_run_bounds(packed_keys)
    return alphabet, *np.divmod(packed_keys[starts], len(texts)), stops - starts
