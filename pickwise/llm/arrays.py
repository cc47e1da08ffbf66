"""NumPy and Arrow utilities shared by the corpus operators for use in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

Batches = Iterator[pa.RecordBatch]

# Tasks process slices of this size so that their arrays fit in the CPU cache regardless of Spark's batch size.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 512

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and position within that list, for flattened lists of the given sizes."""
    list_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        list_indices,
        np.arange(len(list_indices)) - (np.cumsum(sizes) - sizes)[list_indices],
    )


def find_run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of consecutive equal values."""
    if not len(values):
        return np.zeros(0, int), np.zeros(0, int)
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.append(0, boundaries), np.append(boundaries, len(values))


def iter_bounded_slices(
    sizes: np.ndarray, max_size: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices within both limits. A row larger than `max_size` gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop_by_size = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def rebatch_by_text_size(
    batches: Batches, max_size: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Batches:
    """Split record batches into smaller ones, bounded by row count and the byte size of the `text` column."""
    for batch in batches:
        for rows in iter_bounded_slices(byte_sizes(batch["text"]), max_size, max_rows):
            yield batch[rows]


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one size-bounded slice at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in iter_bounded_slices(byte_sizes(texts))]
        )

    return arrow_udf(apply, data_type)(text)


def to_list_array(
    values: np.ndarray | pa.Array, sizes: np.ndarray | list[int]
) -> pa.ListArray:
    """Split flat `values` into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), [matrix.shape[1]] * len(matrix))


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def sum_vectors(
    df: DataFrame,
    emit_pairs: Callable[[Batches], Iterable[tuple[Any, np.ndarray]]],
    key_type: str,
) -> DataFrame:
    """Sum by key the (`key`, `vector`) pairs that `emit_pairs` yields for each partition.

    Each task pre-aggregates its pairs, so it shuffles only one vector per key. Key cardinality must be low.
    """

    def sum_by_key(pairs: Iterable[tuple[Any, np.ndarray]]) -> Batches:
        totals = {}
        for key, vector in pairs:
            totals[key] = totals.get(key, 0.0) + vector.astype(np.float64)
        if totals:
            yield pa.record_batch(
                {
                    "key": list(totals),
                    "vector": from_matrix(np.stack([*totals.values()])),
                }
            )

    def iter_partial_sums(batches: Batches) -> Iterator[tuple[Any, np.ndarray]]:
        for batch in batches:
            yield from zip(batch["key"].to_pylist(), to_matrix(batch["vector"]))

    schema = f"key {key_type}, vector array<double>"
    partial_sums = df.mapInArrow(
        lambda batches: sum_by_key(emit_pairs(batches)), schema
    )
    return partial_sums.repartition("key").mapInArrow(
        lambda batches: sum_by_key(iter_partial_sums(batches)), schema
    )


def broadcast_with_worker_cache(
    spark: SparkSession, build: Callable[[Any], Any], payload: Any
) -> Callable[[], Any]:
    """Broadcast `payload` and return a getter that lazily evaluates `build(payload)` inside a task.

    The payload must be plain data of bounded size. Python workers retain broadcast values between tasks, so the
    built object is cached per worker.
    """
    broadcast = spark.sparkContext.broadcast({"payload": payload})

    def get_or_build() -> Any:
        state = broadcast.value
        if "built" not in state:
            state["built"] = build(state["payload"])
        return state["built"]

    return get_or_build
