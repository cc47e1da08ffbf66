"""Queries that run each corpus operator on a full table with production settings. `sf_dir` is the table directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, sha2, size

from pickwise.llm import packing, quality, simhash, warc
from pickwise.llm.byte_bpe import ByteBpe
from pickwise.llm.documents import is_holdout
from pickwise.llm.language import LanguageModel, fit_language_model
from pickwise.llm.suffix_dedup import remove_repeated_passages
from pickwise.llm.token_counts import count_tokens
from pickwise.llm.tokenizer import TokenizerFile, tokenizer_path
from pickwise.llm.vector_search import TreeIndex, select_valid_vectors
from pickwise.sources.scratch import materialize, scratch_path

SEQUENCE_TOKENS = 2_048
END_OF_DOCUMENT = 1
# Minimum predicted probability for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.3

# DuckDB SQL equivalent of `archived_pages`.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
), marked AS (
    SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS is_revisit FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN original END AS refers_to
FROM marked
"""


def read_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory `<table_name>.parquet` from `sf_dir`."""
    return spark.read.parquet(f"{str(sf_dir).rstrip('/')}/{table_name}.parquet")


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Fit language prototypes on the documents outside the holdout set."""
    return fit_language_model(docs.filter(~is_holdout()))


def train_quality_model(stats_df: DataFrame, sf_dir: str) -> quality.QualityModel:
    """Train a quality classifier on the `statistics` column, excluding holdout labels."""
    return quality.fit_quality_model(
        stats_df,
        read_table(stats_df.sparkSession, sf_dir, "labels").filter(~is_holdout()),
    )


def build_document_pieces(docs: DataFrame) -> DataFrame:
    """Split each document's tokens into pieces of power-of-two length, with their token ids and a checksum."""
    tokenizer = TokenizerFile(tokenizer_path("byte_bpe_50k.json"))
    pieces = packing.decompose_documents(
        docs, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read them back."""
    archive_dir = scratch_path(spark, "warc")
    warc.write_archives(
        warc.build_page_records(read_table(spark, sf_dir, "pages")),
        archive_dir,
        datetime.now(UTC),
    )
    pages = warc.summarize_pages(warc.read_chunks(spark, archive_dir))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbors of each one whose id is divisible by 100."""
    vectors = materialize(
        select_valid_vectors(read_table(spark, sf_dir, "embeddings")), "vectors"
    )
    return TreeIndex(vectors).search(vectors.filter("vec_id % 100 = 0"), count=10)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already occur earlier in the corpus."""
    return remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    stats_df = read_table(spark, sf_dir, "documents").select(
        "doc_id", quality.compute_text_statistics().alias("statistics")
    )
    stats_df = materialize(stats_df, "statistics")
    score = train_quality_model(stats_df, sf_dir).score("statistics")
    scored_df = stats_df.select(
        "doc_id", is_holdout().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and near-duplicate group (Hamming distance <= 3)."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language (the nearest prototype), score and holdout flag."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = docs.select(
        "doc_id",
        is_holdout().alias("held_out"),
        train_language_model(docs).identify().alias("guess"),
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each text's token count and SHA-256 digests of its byte-level BPE ids and decoded bytes."""
    bpe = ByteBpe(spark, tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return bpe.encode(read_table(spark, sf_dir, "documents"), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    return packing.bucket_by_length(
        build_document_pieces(read_table(spark, sf_dir, "documents")).drop("ids")
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each text's bytes and tokens with a cold cache, and flag texts that exceed the sequence length."""
    tokenizer = TokenizerFile(tokenizer_path("word_bpe_49k.json"))
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"),
        tokenizer,
        scratch_path(spark, "token-counts"),
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {SEQUENCE_TOKENS} AS over_limit"
    )
