"""Build training sequences from raw documents: filter by language and quality, deduplicate, and pack.

Each stage reads the output of the previous one. The first stage drops null and empty texts, and the third drops
duplicate rows. Columns outside the `documents` schema are passed through, and every stage accepts an empty table.

    spark-submit --py-files pickwise.zip corpus_pipeline.py DATA OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pickwise.llm import packing, quality, queries, simhash, suffix_dedup
from pickwise.operators.joins import prefilter
from pickwise.session import build_session
from pickwise.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or match none of the corpus languages better than chance."""
    return docs.filter(queries.train_language_model(docs).accepts("text"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that a classifier trained on `labels` scores as low quality. Keep all if there are no labels."""
    statistics = quality.compute_text_statistics("text")
    labeled = prefilter(
        docs.select("doc_id", "text"),
        queries.read_table(spark, sf_dir, "labels"),
        "bigint(doc_id)",
    )
    model = queries.train_quality_model(
        labeled.select("doc_id", statistics.alias("statistics")), sf_dir
    )
    return docs.filter(model.score(statistics) >= queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical and near-identical texts, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of 50 or more words, and drop texts left with no words."""
    deduplicated = suffix_dedup.without_repeated_passages(docs, min_words=50)
    return deduplicated.withColumn("n_chars", length("text").cast("long")).select(
        *docs.columns
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token `ids` per training sequence. A null or empty text yields only an end token."""
    return packing.bucket_within_partitions(queries.build_document_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write the sequences to one directory per length."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    packing.write_buckets(
        run(SparkSession.getActiveSession() or build_session(), args.data), args.output
    )


if __name__ == "__main__":
    main()
