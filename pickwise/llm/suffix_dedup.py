"""Exact substring deduplication with a sparse suffix array.

A window is `min_words` consecutive words, and the head of a suffix is its first few words.

1. Each window selects its minimizer: the suffix whose head has the lowest hash. Identical windows select the same
   offset and adjacent windows usually share a minimizer, so few suffixes are sampled and no duplicate is missed.
2. Spark sorts the sampled suffixes by head. Suffixes that share a head with neither neighbor are dropped.
3. The remaining suffixes are joined with their surrounding words. Within each block of the array, they are sorted
   by the following and by the preceding words, and neighbors are compared to extend matches in both directions.
4. A frequent head can span several blocks. Each block emits only its first occurrence of each window for
   cross-block comparison, so no single task needs every occurrence of a passage.

Words are compared by 32-bit hashes, and heads by 64-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lag,
    lead,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from pickwise.llm.arrays import (
    Batches,
    byte_sizes,
    ragged_indices,
    find_run_bounds,
    iter_bounded_slices,
    rebatch_by_text_size,
)
from pickwise.llm.documents import (
    DOC_KEY,
    with_doc_key,
    deduplicate_by_key,
    original_columns,
    sanitize_text,
)
from pickwise.llm.words import WordIndex, hash_ranges, to_utf8_bytes
from pickwise.sources.scratch import materialize

# Maximum number of suffixes that a task compares at a time.
BLOCK_SUFFIXES = 10_000
ADDED_COLUMNS = ("repeated_words", "removed_words", "removed_spans")

# `before` and `after` count the words on each side of a suffix's start covered by the windows that selected it.
_SUFFIX_SCHEMA = "doc long, variant long, position long, before long, after long"
_MATCH_SCHEMA = (
    "doc long, variant long, start long, stop long, is_copy boolean, digest binary"
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_CUT_RESULT_TYPE = pa.struct(
    zip(
        ("text", *ADDED_COLUMNS),
        (pa.string(), pa.int64(), pa.int64(), pa.list_(_SPAN_TYPE)),
    )
)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from `text` every run of `min_words` words that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id` and then by position, so the first one is kept, even within a single
    document. Null ids sort last, and different texts with the same id are ordered by text hash. Words are split
    on ASCII whitespace and compared as bytes; whitespace around a removed span is preserved.

    Adds `removed_spans` (code point ranges in the original text), `removed_words`, and `repeated_words`, which
    also counts first occurrences. Existing columns with these names are replaced, and all others are kept. Rows
    with the same id and text are deduplicated. Null, empty and short texts pass through unchanged, and an empty
    input returns no rows.
    """
    added_columns = [f"cut.{name}" for name in ADDED_COLUMNS]
    return _with_passages_removed(docs, min_words).select(
        *original_columns(docs, without=ADDED_COLUMNS), *added_columns
    )


def without_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Like `remove_repeated_passages`, but keep the input schema and drop rows whose words are all removed."""
    deduplicated = _with_passages_removed(docs, min_words).where(
        r"cut.removed_words = 0 OR text RLIKE '\\S'"
    )
    return deduplicated.select(*original_columns(docs))


def _with_passages_removed(docs: DataFrame, min_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be positive")
    keyed_docs = with_doc_key(docs)
    suffixes = keyed_docs.select(*DOC_KEY, "text").mapInArrow(
        partial(_sample_suffixes, min_words=min_words), f"{_SUFFIX_SCHEMA}, head long"
    )
    candidates = _find_candidate_suffixes(materialize(suffixes, "suffixes"))
    # Both joins read all columns of this DataFrame so that they reuse a single shuffle of the texts.
    keyed_docs = deduplicate_by_key(keyed_docs)
    matches = (
        keyed_docs.join(candidates.hint("merge"), DOC_KEY)
        .mapInArrow(
            _attach_word_hashes,
            f"{_SUFFIX_SCHEMA}, block long, is_open boolean, words binary",
        )
        .groupBy("block")
        .applyInArrow(lambda block: _extend_matches(block, min_words), _MATCH_SCHEMA)
    )
    spans = (
        _resolve_cross_block_matches(matches)
        .groupBy(*DOC_KEY)
        .agg(collect_list("span").alias("spans"))
    )
    # Spark would inline a deterministic UDF into a downstream filter and evaluate it twice per text.
    remove_spans_udf = arrow_udf(
        _remove_spans, from_arrow_type(_CUT_RESULT_TYPE)
    ).asNondeterministic()
    removal_result = remove_spans_udf(
        when(col("spans").isNotNull(), sanitize_text()), "spans"
    )
    keyed_docs = keyed_docs.join(spans.hint("merge"), DOC_KEY, "left").withColumn(
        "cut", removal_result
    )
    return keyed_docs.withColumn("text", coalesce("cut.text", "text"))


def _sample_suffixes(batches: Batches, min_words: int) -> Batches:
    head_words = (min_words + 3) // 4
    for batch in rebatch_by_text_size(batches):
        words = WordIndex(to_utf8_bytes(batch["text"]))
        text_idx, word_offsets = ragged_indices(
            np.maximum(words.counts - min_words + 1, 0)
        )
        if not len(text_idx):
            continue
        window_starts = words.first[text_idx] + word_offsets
        head_starts = np.arange(len(words.starts) - head_words + 1)
        head_hashes = hash_ranges(
            words.hashes(), head_starts, head_starts + head_words
        ).view(np.int64)
        minimizers = _sliding_argmin(head_hashes, min_words - head_words + 1)[
            window_starts
        ]
        run_starts, run_stops = find_run_bounds(minimizers)
        minimizers, text_idx = minimizers[run_starts], text_idx[run_starts]
        yield pa.record_batch(
            {name: batch[name].take(text_idx) for name in DOC_KEY}
            | {
                "position": minimizers - words.first[text_idx],
                "before": minimizers - window_starts[run_starts],
                "after": window_starts[run_stops - 1] + min_words - minimizers,
                "head": head_hashes[minimizers],
            }
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of `width` hashes, comparing only their upper 32 bits."""
    packed_minima = hashes >> 32 << 32 | np.arange(len(hashes))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_width = current_width + step
    return packed_minima & 0xFFFFFFFF


def _find_candidate_suffixes(suffixes: DataFrame) -> DataFrame:
    """Collect, per document, the `suffixes` that may start a match, each tagged with its suffix array `block`."""

    def filter_shared_heads(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_SUFFIXES):
                block = batch.slice(start, BLOCK_SUFFIXES)
                head_hashes = block["head"].to_numpy()
                # The first and last heads may continue in an adjacent block.
                is_boundary = (head_hashes == head_hashes[0]) | (
                    head_hashes == head_hashes[-1]
                )
                is_candidate = (
                    is_boundary
                    | (head_hashes == np.roll(head_hashes, 1))
                    | (head_hashes == np.roll(head_hashes, -1))
                )
                with_block_id = block.drop_columns(["head", "name"]).append_column(
                    "block", pa.repeat(block["name"][0], len(block))
                )
                yield with_block_id.append_column(
                    "is_open", pa.array(is_boundary)
                ).filter(is_candidate)

    sort_columns = ["head", *DOC_KEY, "position"]
    suffix_columns = ["position", "before", "after", "is_open"]
    return (
        suffixes.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumn("name", xxhash64(*sort_columns))
        .mapInArrow(
            filter_shared_heads, f"{_SUFFIX_SCHEMA}, block long, is_open boolean"
        )
        # Deduplicate suffixes from duplicate rows so that a collected list is never longer than its text.
        .groupBy(*DOC_KEY, *suffix_columns)
        .agg(F.min("block").alias("block"))
        .groupBy(*DOC_KEY)
        .agg(collect_list(struct(*suffix_columns, "block")).alias("suffixes"))
    )


def _attach_word_hashes(batches: Batches) -> Batches:
    """Emit one row per suffix, with a `words` column holding the hashes of the words its windows cover."""
    for batch in rebatch_by_text_size(batches):
        words = WordIndex(to_utf8_bytes(batch["text"]))
        hashes = words.hashes().astype(np.uint32)
        text_idx, suffixes = (
            ragged_indices(batch["suffixes"].value_lengths().to_numpy())[0],
            batch["suffixes"].flatten(),
        )
        columns = {name: batch[name].take(text_idx) for name in DOC_KEY} | {
            name: suffixes.field(name)
            for name in ("position", "before", "after", "block", "is_open")
        }
        suffix_starts = words.first[text_idx] + columns["position"].to_numpy()
        starts, stops = (
            suffix_starts - columns["before"].to_numpy(),
            suffix_starts + columns["after"].to_numpy(),
        )
        for rows in iter_bounded_slices(stops - starts, max_rows=BLOCK_SUFFIXES):
            context_hashes = [
                hashes[a:b].tobytes()
                for a, b in zip(starts[rows].tolist(), stops[rows].tolist())
            ]
            yield pa.record_batch(columns)[rows].append_column(
                "words", pa.array(context_hashes)
            )


def _extend_matches(block: pa.Table, min_words: int) -> pa.Table:
    """Return the word ranges repeated within a block, and the `digest`s of windows that may repeat in other blocks."""
    block = block.sort_by([(name, "ascending") for name in (*DOC_KEY, "position")])
    position, before, after = (
        block[name].to_numpy() for name in ("position", "before", "after")
    )
    max_before = before.max()
    offsets = np.arange(-max_before, min_words)
    hash_matrix = np.zeros((len(block), len(offsets)), np.uint32)
    is_covered = (offsets >= -before[:, None]) & (offsets < after[:, None])
    hash_matrix[is_covered] = np.frombuffer(
        b"".join(block["words"].to_numpy()), np.uint32
    )

    # Two windows are equal if their suffixes match far enough both to the right and to the left.
    suffix_idx, window_offset = ragged_indices(before + after - min_words + 1)
    left_length = before[suffix_idx] - window_offset
    right_class = _prefix_equivalence_classes(hash_matrix[:, max_before:])[
        suffix_idx, min_words - left_length
    ]
    left_class = _prefix_equivalence_classes(hash_matrix[:, :max_before][:, ::-1])[
        suffix_idx, left_length
    ]
    window_keys = (left_length * len(block) + right_class) * len(block) + left_class
    _, first_idx, window_class, counts = np.unique(
        window_keys, return_index=True, return_inverse=True, return_counts=True
    )
    is_first = first_idx[window_class] == np.arange(len(window_class))
    window_starts = position[suffix_idx] - left_length
    doc_keys = np.column_stack([block[name].to_numpy() for name in DOC_KEY])
    doc_idx = np.cumsum(np.append(0, (doc_keys[1:] != doc_keys[:-1]).any(axis=1)))[
        suffix_idx
    ]

    def build_ranges(
        first_windows: np.ndarray,
        last_windows: np.ndarray,
        is_copy: bool,
        digests: pa.Array,
    ) -> pa.Table:
        return pa.table(
            {name: block[name].take(suffix_idx[first_windows]) for name in DOC_KEY}
            | {
                "start": window_starts[first_windows],
                "stop": window_starts[last_windows] + min_words,
            }
            | {"is_copy": np.full(len(first_windows), is_copy), "digest": digests}
        )

    def merge_windows(window_idx: np.ndarray, is_copy: bool) -> pa.Table:
        # Windows are sorted by document and position. Overlapping windows in a document are emitted as one range.
        gaps = np.diff(window_starts[window_idx], prepend=0)
        run_starts, run_stops = find_run_bounds(
            doc_idx[window_idx] + np.cumsum((gaps < 0) | (gaps > min_words))
        )
        return build_ranges(
            window_idx[run_starts],
            window_idx[run_stops - 1],
            is_copy,
            pa.nulls(len(run_starts), pa.binary()),
        )

    boundary_windows = np.flatnonzero(
        is_first & block["is_open"].to_numpy()[suffix_idx]
    )
    digests = [
        xxhash.xxh3_128_digest(hash_matrix[row, column : column + min_words])
        for row, column in zip(
            suffix_idx[boundary_windows].tolist(),
            (max_before - left_length[boundary_windows]).tolist(),
        )
    ]
    return pa.concat_tables(
        [
            merge_windows(np.flatnonzero(~is_first), is_copy=True),
            merge_windows(
                np.flatnonzero(is_first & (counts[window_class] > 1)), is_copy=False
            ),
            build_ranges(
                boundary_windows,
                boundary_windows,
                False,
                pa.array(digests, pa.binary()),
            ),
        ]
    ).combine_chunks()


def _prefix_equivalence_classes(word_hashes: np.ndarray) -> np.ndarray:
    """Assign prefix class ids by sorting rows. Two rows share an id in column n if their first n words are equal."""
    word_hashes = np.pad(word_hashes, ((0, 0), (1, 0)))
    order = np.argsort(
        np.ascontiguousarray(word_hashes).view(f"V{word_hashes[0].nbytes}").ravel()
    )
    sorted_rows = word_hashes[order]
    has_diverged = np.logical_or.accumulate(sorted_rows[1:] != sorted_rows[:-1], axis=1)
    classes = np.zeros(word_hashes.shape, np.int32)
    classes[order[1:]] = np.cumsum(has_diverged, axis=0, dtype=np.int32)
    return classes


def _resolve_cross_block_matches(matches: DataFrame) -> DataFrame:
    """Return each repeated `span`. A digest appears at most once per block, and ranges without one pass through."""
    null_digest_salt = when(col("digest").isNull(), xxhash64(*DOC_KEY, "start"))
    digest_window = Window.partitionBy("digest", null_digest_salt).orderBy(
        *DOC_KEY, "start"
    )
    has_earlier, has_later = (
        offset_fn("digest").over(digest_window).isNotNull() for offset_fn in (lag, lead)
    )
    return (
        matches.withColumns({"has_earlier": has_earlier, "has_later": has_later})
        .where("digest IS NULL OR has_earlier OR has_later")
        .selectExpr(
            *DOC_KEY, "struct(start, stop, is_copy OR has_earlier AS is_copy) AS span"
        )
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_in_slice(to_utf8_bytes(texts[rows]), spans[rows])
            for rows in iter_bounded_slices(byte_sizes(texts))
        ]
    )


def _remove_spans_in_slice(texts: list[bytes], spans: pa.Array) -> pa.Array:
    words = WordIndex(texts)
    flat_spans = spans.flatten()
    text_idx = ragged_indices(pc.list_value_length(spans).fill_null(0).to_numpy())[0]
    start, stop = (
        words.first[text_idx] + flat_spans.field(name).to_numpy()
        for name in ("start", "stop")
    )
    is_copy = flat_spans.field("is_copy").to_numpy(zero_copy_only=False)
    results = [
        {"text": None, "repeated_words": 0, "removed_words": 0, "removed_spans": []}
        for _ in texts
    ]
    boundaries_by_row = {}
    for row, word_start, word_stop in _merge_ranges(text_idx, start, stop):
        results[row]["repeated_words"] += word_stop - word_start
    for row, word_start, word_stop in _merge_ranges(
        text_idx[is_copy], start[is_copy], stop[is_copy]
    ):
        results[row]["removed_words"] += word_stop - word_start
        boundaries_by_row.setdefault(row, []).extend(
            [words.starts[word_start], words.stops[word_stop - 1]] - words.offsets[row]
        )
    for row, boundaries in boundaries_by_row.items():
        parts = [
            texts[row][a:b].decode()
            for a, b in zip([0, *boundaries], [*boundaries, None])
        ]
        part_ends = np.cumsum([len(part) for part in parts]).tolist()
        results[row] |= {
            "text": "".join(parts[::2]),
            "removed_spans": list(zip(part_ends[::2], part_ends[1::2])),
        }
    return pa.array(results, _CUT_RESULT_TYPE)


def _merge_ranges(
    text_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> list[list[int]]:
    """Merge overlapping or adjacent ranges within each text into [text index, start, stop] triples."""
    if not len(text_idx):
        return []
    order = np.argsort(start)
    text_idx = text_idx[order]
    start = start[order]
    stop = np.maximum.accumulate(stop[order])
    is_disjoint = (start[1:] > stop[:-1]) | (text_idx[1:] != text_idx[:-1])
    is_first = np.append(True, is_disjoint)
    is_last = np.append(is_disjoint, True)
    return np.column_stack(
        [text_idx[is_first], start[is_first], stop[is_last]]
    ).tolist()
