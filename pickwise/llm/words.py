"""Vectorized word tokenization and hashing for batches of texts. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa

from pickwise.llm.arrays import GOLDEN_RATIO_64, mix64, ragged_indices

_INVERSE_GOLDEN_RATIO_64 = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 32) | (data - np.uint8(9) <= 4)


class WordIndex:
    """Word offsets for a batch of texts, with words numbered consecutively across the batch.

    Text `t` starts at byte `offsets[t]` of `data` and contains `counts[t]` words, starting at word `first[t]`.
    Word `w` is `data[starts[w]:stops[w]]`.
    """

    def __init__(self, texts: list[bytes]) -> None:
        # Spaces separate the texts, and the padding lets `hashes` load eight bytes anywhere in the last word.
        self.data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        space_mask = is_space(self.data)
        boundaries = np.flatnonzero(space_mask[1:] != space_mask[:-1]) + 1
        self.starts = boundaries[0::2]
        self.stops = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.stops - self.starts
        word_idx, chunk_idx = ragged_indices((lengths + 7) >> 3)
        remaining = (lengths[word_idx] - 8 * chunk_idx).astype(np.uint64)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = uint64_view[self.starts[word_idx] + 8 * chunk_idx] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        return np.add.reduceat(
            mix64(chunks + remaining * GOLDEN_RATIO_64), np.flatnonzero(chunk_idx == 0)
        )

    def shingles(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each `size`-word shingle. Shorter texts yield one, empty texts none."""
        text_idx, position = ragged_indices(
            np.maximum(self.counts - size + 1, self.counts > 0)
        )
        starts = self.first[text_idx] + position
        return text_idx, hash_ranges(
            hashes, starts, starts + np.minimum(self.counts, size)[text_idx]
        )


def hash_ranges(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a position-independent hash of each `hashes[start:stop]`, using polynomial prefix sums."""
    prefix_sums = np.append(
        np.uint64(0),
        np.cumsum(hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64))),
    )
    return mix64(
        (prefix_sums[stops] - prefix_sums[starts])
        * np.cumprod(np.full(len(hashes), _INVERSE_GOLDEN_RATIO_64))[starts]
    )
