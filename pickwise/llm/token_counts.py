"""Cached token counting, so that no text is encoded twice by the same tokenizer."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    regexp_replace,
    sha2,
    unhex,
)

from pickwise.llm.arrays import Batches, rebatch_by_text_size
from pickwise.llm.documents import select_texts
from pickwise.llm.pieces import BATCH_BYTES, BATCH_ROWS
from pickwise.llm.tokenizer import TokenizerFile
from pickwise.operators.joins import is_broadcastable, join_lookup, prefilter
from pickwise.sources.folders import Folder
from pickwise.sources.scratch import materialize


class TokenCountCache:
    """An append-only Parquet table of `content_digest` and `n_tokens`, partitioned by tokenizer version.

    Each row is valid independently of the others, so partial or repeated appends are safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, tokenizer: TokenizerFile
    ) -> None:
        self._spark = spark
        self._path = f"{path.rstrip('/')}/tokenizer_digest={tokenizer.version}"

    def read(self) -> DataFrame:
        """Read the cached counts for this tokenizer. The result may contain duplicate digests."""
        if not Folder(self._spark, self._path).entry_count():
            return self._spark.range(0).selectExpr(
                "binary('') AS content_digest", "id AS n_tokens"
            )
        return self._spark.read.schema("content_digest binary, n_tokens long").parquet(
            self._path
        )

    def append(self, counts: DataFrame) -> None:
        """Append rows of `content_digest` and `n_tokens` to the cache."""
        counts.write.mode("append").parquet(self._path)


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_path: str
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `was_cached` for each row, appending new counts to the cache.

    Texts share a cache entry if they are equal after normalization, which never affects tokenization: null
    becomes empty, and runs of ASCII whitespace collapse to one space if the tokenizer does the same.
    Only distinct cache misses are encoded, each in full. Duplicate rows and null ids are preserved, other
    columns are ignored, and an empty input returns no rows and leaves the cache unchanged.
    """
    cache = TokenCountCache(docs.sparkSession, cache_path, tokenizer)
    normalized_text = (
        regexp_replace("text", r"\s{2,}|[\t-\r]", " ")
        if tokenizer.collapses_space
        else col("text")
    )
    texts = select_texts(docs).withColumn(
        "content_digest", unhex(sha2(normalized_text, 256))
    )
    digests = texts.selectExpr(
        "doc_id", "bigint(octet_length(text)) AS n_bytes", "content_digest"
    )
    digests = materialize(digests, "content-digests")
    distinct_digests = digests.select("content_digest").distinct()
    cache_lookup = distinct_digests.join(
        cache.read(), "content_digest", "left"
    ).groupBy("content_digest")
    cache_lookup = materialize(
        cache_lookup.agg(F.min("n_tokens").alias("n_tokens")), "stored-counts"
    )
    cache_misses = cache_lookup.filter("n_tokens IS NULL").select("content_digest")
    counts = cache_lookup.filter("n_tokens IS NOT NULL").withColumn(
        "was_cached", lit(True)
    )
    if not cache_misses.isEmpty():
        uncached_texts = get_uncached_texts(
            texts, cache_misses, any_hits=not counts.isEmpty()
        )
        new_counts = materialize(_encode(uncached_texts, tokenizer), "fresh-counts")
        cache.append(new_counts)
        counts = counts.unionByName(new_counts.withColumn("was_cached", lit(False)))
    doc_counts = join_lookup(digests, counts, ["content_digest"])
    return doc_counts.select("doc_id", "n_bytes", "n_tokens", "was_cached")


def get_uncached_texts(
    texts: DataFrame, cache_misses: DataFrame, any_hits: bool
) -> DataFrame:
    """Return one text for each digest in the materialized `cache_misses` table.

    Duplicates are dropped before the single shuffle of the texts. So are cache hits: all of them if the misses
    can be broadcast, and otherwise those rejected by a Bloom filter of the misses.
    """
    # Make the digest non-nullable so that Spark does not recompute it for the join's null check.
    texts = texts.select(
        coalesce("content_digest", lit(b"")).alias("content_digest"), "text"
    )
    if is_broadcastable(cache_misses):
        return texts.join(broadcast(cache_misses), "content_digest").dropDuplicates(
            ["content_digest"]
        )
    if any_hits:
        # The generator blocks predicate pushdown, which would recompute each digest once per Bloom filter hash.
        texts = texts.selectExpr(
            "explode(array(content_digest)) AS content_digest", "text"
        )
        texts = prefilter(texts, cache_misses, "content_digest")
    return texts.dropDuplicates(["content_digest"]).join(cache_misses, "content_digest")


def _encode(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    get_encoder = tokenizer.ship(texts.sparkSession)

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, BATCH_BYTES, BATCH_ROWS):
            counts = get_encoder()(batch["text"]).value_lengths().cast(pa.int64())
            yield pa.record_batch(
                {"content_digest": batch["content_digest"], "n_tokens": counts}
            )

    return texts.mapInArrow(count_batch_tokens, "content_digest binary, n_tokens long")
