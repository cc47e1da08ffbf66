"""Skew-resistant joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, desc, expr, xxhash64

# Maximum size of a broadcast table. Each row is weighted by its size as text, in units of ROW_BYTES,
# so the two limits together allow about 50 MB.
BROADCAST_ROWS = 200_000
ROW_BYTES = 256
# Size of the Bloom filter used by `prefilter`, in 64-bit words.
FILTER_WORDS = 2**20
# Target rows per salt bucket. Replicating the lookup row for each bucket adds about 0.1% more rows.
PIECE_ROWS = 1_000
# Caps both the number of salted keys and the buckets per key. In a large table, no bucket or unsalted key
# then holds much more than 1 / MAX_SALT_BUCKETS of the rows.
MAX_SALT_BUCKETS = 10_000

# Rows sampled per bucket to estimate key counts. A key spanning three buckets is missed once in 10^8 times.
_SAMPLES_PER_BUCKET = 20


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast. Triggers a job that stops once the answer is known."""
    row_weight = f"int(octet_length(string(struct(*))) DIV {ROW_BYTES} + 1)"
    return (
        df.selectExpr(f"explode_outer(array_repeat(0, {row_weight}))")
        .offset(BROADCAST_ROWS)
        .isEmpty()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Join to `lookup` with a broadcast join if it is small enough, otherwise with a salted join.

    `lookup` should be materialized or cheap to recompute. To skip the size check, pass as `small` an earlier
    `is_broadcastable` result for `lookup` or a superset of it.
    """
    if is_broadcastable(lookup) if small is None else small:
        return rows.join(broadcast(lookup), list(keys), how)
    return HotKeys(rows, keys).join(rows, lookup, how)


def prefilter(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose SQL expression `key` has no match in `wanted`, without shuffling `rows`.

    `wanted` should be materialized. Each of its keys sets two bits in one word of a Bloom filter, so the
    broadcast size is bounded. The false positive rate is about 1 in 500 for a million keys and 1 in 14 for
    ten million, so this reduces the input of a later join but cannot replace it.
    """
    return _apply_join_filter(rows, wanted, key, "left_semi")


def prefilter_complement(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows that `prefilter` drops, without a shuffle. None has its `key` in `wanted`."""
    return _apply_join_filter(rows, wanted, key, "left_anti")


def _apply_join_filter(
    rows: DataFrame, wanted: DataFrame, key: str, how: str
) -> DataFrame:
    word_index = expr(f"pmod(xxhash64({key}), {FILTER_WORDS})")
    bit_mask = expr(
        f"shiftleft(1L, hash({key}) & 63) | shiftleft(1L, hash({key}, 1) & 63)"
    )
    bloom_filter = wanted.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    might_contain = (col("word") == word_index) & (
        col("bits").bitwiseAND(bit_mask) == bit_mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


class HotKeys:
    """Detect a table's most frequent keys once and use them to salt joins with the same skew.

    Key counts are estimated from a sample. They only affect partitioning, never the join result.
    Pass `count_copies=False` if the rows are deduplicated before the join.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], count_copies: bool = True
    ) -> None:
        self._keys = list(keys)
        samples_per_bucket = min(_SAMPLES_PER_BUCKET, PIECE_ROWS)
        sample = rows.sample(fraction=samples_per_bucket / PIECE_ROWS, seed=0)
        hot_keys = (
            (sample if count_copies else sample.distinct())
            .groupBy(xxhash64(*keys).alias("key_hash"))
            .count()
            .filter(f"count > {samples_per_bucket}")
            .orderBy(desc("count"))
            .limit(MAX_SALT_BUCKETS)
            .selectExpr(
                "key_hash",
                f"least(ceil(count / {samples_per_bucket}), {MAX_SALT_BUCKETS}) AS pieces",
            )
            .toArrow()
        )
        self._pieces = (
            rows.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None
        )

    @property
    def found(self) -> bool:
        """Whether any hot keys were detected."""
        return self._pieces is not None

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join, salting hot keys to spread them across tasks.

        The salt is a hash of the row's content, so it is deterministic across task retries.
        """
        if not self.found:
            return rows.join(lookup, self._keys, how)
        salted_rows = self._with_salt(rows, "pmod(xxhash64(*), coalesce(pieces, 1))")
        replicated_lookup = self._with_salt(
            lookup, "explode(sequence(0L, coalesce(pieces, 1) - 1))"
        )
        # Force a sort-merge join: broadcasting `rows` would put all of a key's buckets in its lookup row's task.
        return salted_rows.join(
            replicated_lookup.hint("merge"), [*self._keys, "salt"], how
        ).drop("salt")

    def _with_salt(self, df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.withColumn("key_hash", xxhash64(*self._keys))
            .join(broadcast(self._pieces), "key_hash", "left")
            .selectExpr("*", f"{salt_expr} AS salt")
            .drop("key_hash", "pieces")
        )
