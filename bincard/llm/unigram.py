"""Unigram baseline for interpreting language model scores."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, ifnull, lit, log10

from bincard.llm.arrays import Packed
from bincard.llm.documents import text_key
from bincard.llm.vocabulary import (
    MAX_COMMON_TERMS,
    TermEncoder,
    TermSums,
    count_terms,
    sum_over_terms,
)
from bincard.llm.words import NON_WHITESPACE_PATTERN, Words
from bincard.scratch import materialize


def unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    max_common: int = MAX_COMMON_TERMS,
    spell: TermEncoder | None = None,
) -> TermSums:
    """Score every row of ``docs`` using token counts from ``train_docs``, with add-one smoothing.

    A text's tokens are its lowercased words plus an end-of-text token, so a null or empty text has one token.
    ``sums`` has the columns ``doc_id``, ``text_key``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` and ``base_score`` (the log10 probability). Duplicate training rows are each counted.
    With no training rows, every token is out of vocabulary and every score is 0.
    """
    counts = materialize(count_terms(train_docs, tokens_of))
    n_train_tokens, vocab_size = counts.agg(
        ifnull(F.sum("occurrences"), lit(0)), count("*")
    ).first()
    vocabulary = counts.withColumn("value", log10(col("occurrences") + 1))
    term_sums = sum_over_terms(
        docs.select("doc_id", text_key(), "text"),
        tokens_of,
        vocabulary,
        max_common,
        spell,
    )
    scores = term_sums.sums.select(
        col("doc_id").cast("long"),
        "text_key",
        col("n_terms").alias("n_tokens"),
        col("n_listed").alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (
            col("total") - col("n_terms") * math.log10(n_train_tokens + vocab_size + 1)
        ).alias("base_score"),
    )
    return term_sums._replace(sums=scores)


def tokens_of(texts: Packed) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split each text into words and append an empty string as its end-of-text token."""
    words = Words.of(texts, NON_WHITESPACE_PATTERN)
    token_offsets = np.insert(
        words.letters.offsets,
        words.offsets[1:],
        words.letters.offsets[words.offsets[1:]],
    )
    return Packed(
        words.letters.values, token_offsets
    ).to_binary(), words.offsets + np.arange(len(words.offsets))
