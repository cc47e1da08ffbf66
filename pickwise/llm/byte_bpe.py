"""Byte-level BPE tokenization over overlapping chunks.

Regex pre-tokenization dominates encoding time, so long texts are split into overlapping chunks that are
pre-tokenized in parallel. A chunk may start inside a pre-token, but once it shares a boundary with the previous
chunk, all later boundaries agree. The chunks are merged at that boundary, and each resulting piece (pre-token)
is then encoded independently.
"""

import base64
from collections.abc import Callable, Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, count, expr, length, xxhash64

from pickwise.llm.arrays import (
    Batches,
    map_texts,
    broadcast_with_worker_cache,
    iter_bounded_slices,
    rebatch_by_text_size,
    to_list_array,
)
from pickwise.llm.documents import select_texts
from pickwise.llm.pieces import (
    BATCH_BYTES,
    BATCH_ROWS,
    ID_LISTS,
    SPLIT_PATTERN,
    PieceCache,
)
from pickwise.llm.splitting import RegexSplitter

# Number of trailing pre-tokens in a chunk that may be truncation artifacts, e.g. "'ll" cut to "'l" yields two.
_UNSTABLE_PIECES = 2


class ByteBpe:
    """Encoder and decoder for a `.tiktoken` rank file. The file only needs to be readable on the driver.

    `pattern` must match at every position and must not contain capture groups or lookbehinds.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        content = Path(ranks_path).read_bytes()
        self._splitter = RegexSplitter(pattern)
        self._cache = broadcast_with_worker_cache(spark, _build_piece_cache, content)
        self._tokens = broadcast_with_worker_cache(spark, _build_token_bytes, content)

    def encode(
        self,
        docs: DataFrame,
        chunk_chars: int = 16_384,
        overlap: int = 128,
        round_trip: bool = False,
    ) -> DataFrame:
        """Return `doc_id` and the token `ids` of the full text for each row. Chunk size does not affect the result.

        Null and empty texts produce no tokens, and special tokens are treated as plain text. Duplicate rows and
        null ids are preserved, other columns are ignored, and empty input returns no rows. Texts that fit in one
        chunk need no merging and are not shuffled. `round_trip` adds a `decoded` bytes column computed in the same
        Python worker; calling `decode` afterwards would start a second worker per task.
        """
        if chunk_chars < 1 or overlap < 0:
            raise ValueError(
                "Chunks need a positive length and an overlap of at least 0"
            )
        splitter = self._splitter
        get_cache = self._cache
        get_token_bytes = self._tokens
        output_fields = (
            "ids array<int>, decoded binary" if round_trip else "ids array<int>"
        )

        def with_token_ids(
            batch: pa.RecordBatch, split_texts: Iterable[list[str]]
        ) -> pa.RecordBatch:
            pieces = [
                pa.array(text_pieces, pa.large_string()) for text_pieces in split_texts
            ]
            ids = get_cache().encode(
                to_list_array(pa.concat_arrays(pieces), [*map(len, pieces)])
            )
            batch = batch.append_column("ids", ids)
            return (
                batch.append_column("decoded", _decode(ids, get_token_bytes()))
                if round_trip
                else batch
            )

        def encode_single_chunk(batches: Batches) -> Batches:
            for batch in rebatch_by_text_size(batches, BATCH_BYTES, BATCH_ROWS):
                yield with_token_ids(
                    batch.select(["doc_id"]),
                    map(splitter.pieces, batch["text"].to_pylist()),
                )

        def compute_piece_lengths(chunks: pa.Array) -> pa.Array:
            lengths = [
                np.fromiter(map(len, splitter.pieces(chunk)), np.int32)
                for chunk in chunks.to_pylist()
            ]
            return to_list_array(np.concatenate(lengths), [*map(len, lengths)])

        def encode_multi_chunk(batches: Batches) -> Batches:
            for batch in batches:
                for rows in iter_bounded_slices(
                    batch["chunks"].value_lengths().to_numpy(),
                    BATCH_BYTES // chunk_chars,
                ):
                    split_texts = (
                        _merge_chunk_pieces(chunks.values, chunk_chars, splitter)
                        for chunks in batch["chunks"][rows]
                    )
                    yield with_token_ids(
                        batch.select(["doc_id", "copies"])[rows], split_texts
                    )

        texts = select_texts(docs)
        is_single_chunk = length("text") <= chunk_chars + overlap
        multi_chunk_df = (
            _split_into_chunks(texts.filter(~is_single_chunk), chunk_chars, overlap)
            .withColumn(
                "lengths", map_texts(col("chunk"), compute_piece_lengths, "array<int>")
            )
            .groupBy("doc_id", "variant", "copies")
            .agg(
                expr(
                    "sort_array(collect_list(struct(start, chunk, lengths))) AS chunks"
                )
            )
            .mapInArrow(
                encode_multi_chunk, f"doc_id long, copies long, {output_fields}"
            )
            .selectExpr("*", "explode(sequence(1L, copies)) AS copy")
            .drop("copies", "copy")
        )
        return (
            texts.filter(is_single_chunk)
            .mapInArrow(encode_single_chunk, f"doc_id long, {output_fields}")
            .union(multi_chunk_df)
        )

    def decode(self, ids: str | Column) -> Column:
        """Decode token ids to bytes. Return null if the list is null or any id is null or out of vocabulary."""
        get_token_bytes = self._tokens

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return _decode(id_lists, get_token_bytes())

        return arrow_udf(decode_batch, "binary")(ids)


def merge_chunk_boundaries(
    chunk_boundaries: list[np.ndarray], next_boundary: Callable[[int], int]
) -> np.ndarray:
    """Merge the sorted pre-token boundaries of each chunk into the boundaries of the full text.

    A chunk's boundaries are accepted from the last confirmed boundary onward, provided the chunk contains it. If
    it does not, because a pre-token extends past the overlap, `next_boundary` rescans the text until they align.
    """
    boundaries, last_boundary = [np.zeros(1, int)], 0
    for candidates in chunk_boundaries:
        while last_boundary < candidates[-1]:
            idx = np.searchsorted(candidates, last_boundary)
            boundaries.append(
                candidates[idx + 1 :]
                if candidates[idx] == last_boundary
                else [next_boundary(last_boundary)]
            )
            last_boundary = int(boundaries[-1][-1])
    return np.concatenate(boundaries)


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split texts into chunks shuffled across the cluster. Chunks of duplicate rows are merged and counted in `copies`."""

    def split_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            row_indices, starts, chunks = zip(
                *(
                    (row_idx, start, text[start : start + chunk_chars + overlap])
                    for row_idx, text in enumerate(batch["text"].to_pylist())
                    for start in range(0, len(text) - overlap, chunk_chars)
                )
            )
            doc_keys = batch.select(["doc_id", "variant"]).take(list(row_indices))
            yield doc_keys.append_column("start", pa.array(starts)).append_column(
                "chunk", pa.array(chunks)
            )

    chunks = texts.withColumn("variant", xxhash64("text")).mapInArrow(
        split_batches, "doc_id long, variant long, start long, chunk string"
    )
    return chunks.groupBy(*chunks.columns).agg(count("*").alias("copies"))


def _merge_chunk_pieces(
    chunks: pa.StructArray, chunk_chars: int, splitter: RegexSplitter
) -> list[str]:
    *leading_chunks, last_chunk = chunks.field("chunk").to_pylist()
    text = "".join(chunk[:chunk_chars] for chunk in leading_chunks) + last_chunk
    chunk_boundaries = []
    for start, lengths in zip(
        chunks.field("start").to_pylist(), chunks.field("lengths")
    ):
        stable_lengths = lengths.values.to_numpy()[
            : -_UNSTABLE_PIECES if len(chunk_boundaries) < len(leading_chunks) else None
        ]
        chunk_boundaries.append(np.cumsum(np.append(start, stable_lengths)))
    masked = splitter.masked(text)
    boundaries = merge_chunk_boundaries(
        chunk_boundaries,
        lambda position: splitter.pattern.match(masked, position).end(),
    )
    return [text[start:stop] for start, stop in pairwise(boundaries.tolist())]


def _decode(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    decoded = []
    for rows in iter_bounded_slices(sizes):
        ids = id_lists[rows].flatten().fill_null(-1).to_numpy()
        tokens = token_bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
        )
        decoded.append(pc.binary_join(to_list_array(tokens, sizes[rows]), b""))
    return pc.if_else(id_lists.is_valid(), pa.concat_arrays(decoded), None)


def _parse_ranks(content: bytes) -> dict[bytes, int]:
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }


def _build_piece_cache(content: bytes) -> PieceCache:
    # The input is already pre-tokenized, so use a pattern that matches each piece in full.
    encoding = tiktoken.Encoding(
        "pieces",
        pat_str=r"(?s).+",
        mergeable_ranks=_parse_ranks(content),
        special_tokens={},
    )
    return PieceCache(
        lambda pieces: pa.array(
            map(encoding.encode_ordinary, pieces.to_pylist()), ID_LISTS
        )
    )


def _build_token_bytes(content: bytes) -> pa.Array:
    tokens_by_rank = {rank: token for token, rank in _parse_ranks(content).items()}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )
