"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split according to the binary representation of its length, and each piece becomes one sequence.
Batches are sampled from a single length bucket, so no padding is needed and no sequence spans documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from pickwise.llm.arrays import Batches, rebatch_by_text_size
from pickwise.llm.documents import select_texts
from pickwise.llm.pieces import BATCH_BYTES, BATCH_ROWS
from pickwise.llm.tokenizer import TokenizerFile
from pickwise.operators.ordered import with_position
from pickwise.sources.scratch import materialize


def power_of_two_pieces(num_tokens: int, max_length: int) -> Iterator[tuple[int, int]]:
    """Yield the start and length of each piece of a document, longest first."""
    start = 0
    while start < num_tokens:
        length = min(max_length, 1 << ((num_tokens - start).bit_length() - 1))
        yield start, length
        start += length


def decompose_documents(
    docs: DataFrame, tokenizer: TokenizerFile, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Return one row per piece: `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian int32 bytes).

    Each text is tokenized in full and terminated with `end_id`, so a null or empty text yields one piece of length 1.
    Duplicate rows and rows with a null id are processed like any other. Other columns are ignored, and empty
    input returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    get_encoder = tokenizer.ship(docs.sparkSession)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, BATCH_BYTES, BATCH_ROWS):
            encoded = get_encoder()(batch["text"])
            sizes = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(sizes), end_id
            ).astype("<i4", copy=False)
            rows, starts, lengths = np.array(
                [
                    (row, *piece)
                    for row, size in enumerate(sizes)
                    for piece in power_of_two_pieces(int(size) + 1, max_length)
                ]
            ).T
            offsets = np.append(0, np.cumsum(lengths) * ids.itemsize).astype(np.int32)
            packed = pa.Array.from_buffers(
                pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            )
            span_columns = {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts,
                "length": lengths,
            }
            yield pa.record_batch(
                span_columns | {"doc_tokens": sizes[rows] + 1, "ids": packed}
            )

    return select_texts(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def bucket_by_length(pieces: DataFrame) -> DataFrame:
    """Assign each piece to its own sequence by adding `sequence_id` and an `offset` that is always 0.

    Ids are consecutive from 0, longest first, so each bucket is a contiguous id range. Tasks receive equal-sized
    ranges regardless of bucket skew. Ties are broken by `doc_id`, `start` and a hash of all columns.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    keyed_df = pieces.select(
        (-col("length")).alias("bucket"), "doc_id", "start", struct("*").alias("piece")
    )
    keyed_df = keyed_df.withColumn("tie", xxhash64("piece"))
    numbered_df = with_position(keyed_df, ["bucket", "doc_id", "start", "tie"])
    return numbered_df.selectExpr("piece.*", "position AS sequence_id", "0L AS offset")


def bucket_within_partitions(pieces: DataFrame) -> DataFrame:
    """Like `bucket_by_length`, but avoid a shuffle by bucketing each partition independently.

    Ids are unique but not consecutive, and depend on the partitioning, so materialize the result before reusing it.
    """
    sorted_df = pieces.sortWithinPartitions(desc("length"), "doc_id", "start")
    return sorted_df.withColumns(
        {"sequence_id": monotonically_increasing_id(), "offset": lit(0).cast("long")}
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to a new Parquet table partitioned by `length`, so a data loader can sample batches per bucket."""
    sequences.write.partitionBy("length").parquet(path)
