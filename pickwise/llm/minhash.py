"""Document fingerprinting with one-permutation MinHash.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash (Li, Owen and Zhang,
2012). Empty bins are filled by optimal densification (Shrivastava, 2017), and only a few low-order bits of each
bin are stored (b-bit MinHash; Li and König, 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from pickwise.llm.arrays import GOLDEN_RATIO_64, from_matrix, map_texts, mix64
from pickwise.llm.documents import sanitize_text
from pickwise.llm.words import WordIndex, to_utf8_bytes

_EMPTY_BIN = np.iinfo(np.uint64).max
# Approximate number of source bins probed per densification iteration.
_PROBES_PER_STEP = 16_384


@dataclass(frozen=True)
class MinHash:
    """MinHash over a text's set of lowercased word shingles, with `bins` values of `bits` bits per fingerprint."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bins < 1:
            raise ValueError("shingle_words and bins must be positive")
        if self.bits not in (1, 2, 4, 8, 16) or self.bins * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and all bins together must fill 64-bit words"
            )

    def fingerprint(self, text: str | Column) -> Column:
        """Return the fingerprint of the full text, packed into an array of longs. It is independent of other rows.

        A text with fewer than `shingle_words` words is treated as one shingle. Null, empty and blank texts share
        one fingerprint, which is dissimilar to that of any text containing words.
        """
        return map_texts(sanitize_text(text), self._fingerprints, "array<bigint>")

    def likeness(self, left: str | Column, right: str | Column) -> Column:
        """Estimate the Jaccard similarity, in [0, 1], from two fingerprints. Return null if either is null.

        The estimate corrects for different minima colliding in their stored bits, which has probability 1 / 2^bits.
        """
        low_bit_mask = lit(
            np.uint64((2**64 - 1) // (2**self.bits - 1)).astype(np.int64).item()
        )

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            diff_bits = left_word.bitwiseXOR(right_word)
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, 2**step))
            return bit_count(diff_bits.bitwiseAND(low_bit_mask))

        mismatches = aggregate(
            zip_with(left, right, count_mismatched_bins), lit(0), lambda acc, x: acc + x
        )
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        words = WordIndex(to_utf8_bytes(pc.utf8_lower(texts)))
        text_indices, hashes = words.shingles(words.hashes(), self.shingle_words)
        minima = np.full(len(texts) * self.bins, _EMPTY_BIN)
        np.minimum.at(minima, text_indices * self.bins + self._bin_of(hashes), hashes)
        minima = self._densify(minima.reshape(-1, self.bins))
        # Salt with the bin index so that collisions in a densified bin are independent of those in its source bin.
        low_bits = mix64(
            minima + np.arange(self.bins, dtype=np.uint64) * GOLDEN_RATIO_64
        ) & (2**self.bits - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        packed = (low_bits.reshape(len(texts), -1, len(shifts)) << shifts).sum(axis=2)
        return from_matrix(packed.view(np.int64))

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.bins >> 32).astype(np.int64)

    def _densify(self, minima: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its random probe sequence, which all texts share."""
        is_filled = minima != _EMPTY_BIN
        rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
        last_attempt = 0
        while len(rows):
            attempts = last_attempt + np.arange(
                1, 2 + min(_PROBES_PER_STEP // len(rows), self.bins)
            )
            source_bins = self._bin_of(
                mix64(
                    (attempts * self.bins + empty_bins[:, None]).astype(np.uint64)
                    * GOLDEN_RATIO_64
                )
            )
            hits = is_filled[rows[:, None], source_bins]
            found = hits.any(axis=1)
            minima[rows[found], empty_bins[found]] = minima[
                rows[found], source_bins[found, hits[found].argmax(axis=1)]
            ]
            rows = rows[~found]
            empty_bins = empty_bins[~found]
            last_attempt = attempts[-1]
        return minima


def fingerprint_to_hex(fingerprint: str | Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )
