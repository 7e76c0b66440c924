"""From raw documents to token ids: filter by quality, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
other tables. Its result is materialized as Parquet, so losing an executor recomputes at most part
of one stage. Every stage except the last preserves its input columns.

Null text is treated as empty text, and an empty table produces an empty result. Duplicate rows are
reduced to one in the second stage, unless they contain no words.

Usage: ``spark-submit corpus_pipeline.py SOURCE TARGET``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from bincard.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    quality_classifier,
    suffix_dedup,
)
from bincard.llm.reports import (
    MULTILINGUAL_RANKS,
    read_table,
    tokenizer_path,
    trusted_documents,
)
from bincard.scratch import discarding_scratch, materialize
from bincard.session import open_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier with trusted documents as positives, and drop the documents it rejects."""
    features = quality_classifier.extract_features(docs)
    return quality_classifier.filter_by_quality(
        docs, quality_classifier.train(features, trusted_documents(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 80% on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, width=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more, keeping the first occurrence."""
    return suffix_dedup.remove_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with byte-level BPE and return ``(doc_id, ids, n_tokens)``."""
    encoded = byte_bpe.encode(docs, tokenizer_path(MULTILINGUAL_RANKS))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


@discarding_scratch()
def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder that holds the tables documents, labels and benchmark"
    )
    parser.add_argument("target", help="a new folder for the token ids")
    args = parser.parse_args()
    run(open_session("corpus-pipeline"), args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
