"""Reports that run each corpus operator with its production settings on a directory of tables.

The directory holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as Parquet. Large outputs,
such as token ids and cleaned texts, are reported as SHA-256 digests so that runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    ifnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    when,
)

from bincard.llm import byte_bpe, language_model, quality_classifier
from bincard.llm.decontamination import find_contamination
from bincard.llm.jaccard_join import near_duplicate_groups
from bincard.llm.license_templates import FAMILY_NAMES, NOTICES
from bincard.llm.licenses import scan_licenses
from bincard.llm.quality_rules import apply_quality_rules
from bincard.llm.suffix_dedup import find_repeats
from bincard.llm.token_counts import count_tokens
from bincard.llm.url_filters import (
    ALLOW,
    BLOCK,
    UNWANTED_PATTERNS,
    Rule,
    classify_urls,
    rule_table,
    site_rule,
)
from bincard.scratch import materialize

COUNTING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKEN_LIMIT = 512
SITE_RULES = (
    site_rule(ALLOW, "org", "/"),
    site_rule(BLOCK, "example.org", "/es/"),
    site_rule(BLOCK, "example.org", "/en/1"),
    site_rule(ALLOW, "com", "/fr/"),
    site_rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to ``fold`` out of ``n_folds``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def trusted_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the documents labelled high quality, excluding the third held out to evaluate the classifier."""
    return read_table(spark, source, "labels").where(
        (col("quality") == 1) & ~in_fold(3, 1)
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words of each document are covered by a benchmark 10-gram, and which items match."""
    contamination = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's connected component, at an 85% Jaccard threshold on four-word shingles."""
    groups = near_duplicate_groups(
        read_table(spark, source, "documents"), width=4, percent=85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def token_counts(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context limit."""
    counts = count_tokens(
        read_table(spark, source, "documents"),
        tokenizer_path(COUNTING_TOKENIZER, tokenizers),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def text_likelihoods(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Report each document's log10 probability under the unigram (``base_score``) and attention models.

    Both models are trained on all documents except one seventh, which is held out for evaluation.
    """
    held_out = in_fold(7, 2)
    ranks_path = tokenizer_path(MULTILINGUAL_RANKS, tokenizers)
    return language_model.score_corpus(
        read_table(spark, source, "documents"), ~held_out, ranks_path
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page by its longest matching site ``rule``, else block it on a ``pattern`` match, else allow it."""
    pattern_rules = [Rule(pattern, pattern, BLOCK) for pattern in UNWANTED_PATTERNS]
    classified = classify_urls(
        read_table(spark, source, "pages"),
        rule_table(spark, [*SITE_RULES, *pattern_rules]),
    )
    is_pattern_rule = col("rule").isin(*UNWANTED_PATTERNS)
    return classified.select(
        "page_id",
        "host",
        "path",
        when(~is_pattern_rule, col("rule")).alias("rule"),
        "verdict",
        when(is_pattern_rule, col("rule")).alias("pattern"),
    )


def license_mentions(spark: SparkSession, source: str) -> DataFrame:
    """Report where each document mentions a license family (the base columns), and all licenses found in it."""
    scanned = scan_licenses(
        read_table(spark, source, "documents"), (*FAMILY_NAMES, *NOTICES)
    )
    family_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_NAMES)
    )

    def format_labels(labels: Column) -> Column:
        return concat_ws(",", sort_array(array_distinct(labels)))

    return scanned.select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["first_word"]).alias("first_word"),
        array_max(family_matches["first_word"]).alias("last_word"),
        format_labels(family_matches["label"]).alias("base_labels"),
        format_labels(col("matches.label")).alias("labels"),
        ifnull(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report what is removed and retained in each document after deduplicating 100-byte substrings."""
    return find_repeats(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's probability of being high quality, training on positives outside the held-out third."""
    features = materialize(
        quality_classifier.extract_features(read_table(spark, source, "documents"))
    )
    model = quality_classifier.train(features, trusted_documents(spark, source))
    predicted = (col("score") >= quality_classifier.THRESHOLD).cast("int")
    return quality_classifier.score(features, model).select(
        "doc_id", in_fold(3, 1).alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's counts, and whether it passes the base rule and its language and source limits."""
    return apply_quality_rules(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        concat_ws(",", "outlying").alias("outlying"),
    )


def token_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting its token count and digests of the ids and decoded bytes."""
    ranks_path = tokenizer_path(MULTILINGUAL_RANKS, tokenizers)
    return byte_bpe.decode(
        byte_bpe.encode(read_table(spark, source, "documents"), ranks_path), ranks_path
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


REPORTS = (
    benchmark_overlap,
    near_duplicate_components,
    token_counts,
    text_likelihoods,
    url_verdicts,
    license_mentions,
    repeated_passages,
    quality_scores,
    quality_verdicts,
    token_round_trip,
)
