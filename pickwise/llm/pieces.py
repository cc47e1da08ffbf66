"""Cached encoding of texts split into pieces. Most words in a corpus repeat, so few pieces need to be tokenized."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pickwise.llm.arrays import byte_sizes, iter_bounded_slices
from pickwise.llm.words import is_space, to_utf8_bytes

# Maps an array of texts to one list of token ids per text.
Encoder = Callable[[pa.Array], pa.ListArray]

ID_LISTS = pa.list_(pa.int32())
# The split pattern that the published byte-level rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Batch size limits in bytes and rows. Each call scans the entire cache, so large batches amortize the cost.
BATCH_BYTES = 1 << 23
BATCH_ROWS = 1 << 16
# Per-worker cache limits: approximate number of entries, and maximum size of a cached piece in bytes.
CACHE_PIECES = 1_500_000
CACHE_PIECE_BYTES = 64

# Second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split each text wherever ASCII whitespace follows a character that is guaranteed not to be whitespace."""
    content = b"".join(to_utf8_bytes(texts))
    text_offsets = np.cumsum([0, *byte_sizes(texts)])
    data = np.frombuffer(content, np.uint8)
    space_mask = is_space(data)
    split_points = np.flatnonzero(space_mask[1:] > space_mask[:-1]) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points[~np.isin(data[split_points - 2], _WIDE_SPACE_BYTES)]] = (
        is_boundary[text_offsets]
    ) = True
    piece_offsets = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(content)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(piece_offsets, text_offsets), pieces
    )


class PieceCache:
    """Per-worker cache of token ids for recently seen pieces."""

    def __init__(self, encode: Encoder) -> None:
        self._encode = encode
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LISTS)

    def __len__(self) -> int:
        return len(self._pieces)

    def encode(self, split_texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids of texts given as lists of pieces, encoding each piece independently."""
        pieces = split_texts.flatten().cast(pa.large_string()).dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        # Arrow's memory pool would otherwise retain freed memory several times the size of the cache.
        pa.default_memory_pool().release_unused()
        text_offsets = np.cumsum([0, *split_texts.value_lengths().to_numpy()])
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _look_up(self, distinct_pieces: pa.Array) -> pa.ListArray:
        batch_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self) + np.arange(len(misses))
        pieces = pa.concat_arrays([self._pieces, misses])
        ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._encode(misses[rows])
                    for rows in iter_bounded_slices(byte_sizes(misses))
                ),
            ]
        )
        # When the cache is full, evict all entries that this batch did not use.
        keep_mask = np.append(
            (batch_indices >= 0) | (len(pieces) <= CACHE_PIECES),
            byte_sizes(misses) <= CACHE_PIECE_BYTES,
        )
        self._pieces, self._ids = (
            (pieces, ids)
            if keep_mask.all()
            else (pieces.filter(keep_mask), ids.filter(keep_mask))
        )
        return ids.take(cache_indices)
