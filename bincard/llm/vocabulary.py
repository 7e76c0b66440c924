"""Count the terms in a corpus and sum per-term values for each document.

Joining every document's terms to the vocabulary would shuffle more data than the corpus itself,
with about 5% of it going to the task for the most frequent word. The join is therefore split in
two: a bounded set of frequent terms is broadcast and looked up during the scan, and only the
remaining rare terms are shuffled. The cutoff does not affect the results.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, monotonically_increasing_id

from bincard.llm.arrays import Packed, offsets_to_row_indices
from bincard.llm.documents import BATCH_BYTES, map_batches, split_batches
from bincard.scratch import materialize

# Limits on the number of broadcast terms and the size of each term in bytes.
MAX_COMMON_TERMS = 400_000
MAX_COMMON_BYTES = 64

# Tokenizes a batch of texts, returning the terms in order and the start offset of each text's terms.
Splitter = Callable[[Packed], tuple[pa.LargeBinaryArray, np.ndarray]]
# Converts a splitter's output, with dictionary-encoded terms, to one binary value per text.
TermEncoder = Callable[[pa.DictionaryArray, np.ndarray], pa.Array]


class TermSums(NamedTuple):
    sums: DataFrame
    spelled: DataFrame


def count_terms(docs: DataFrame, tokenize: Splitter) -> DataFrame:
    """Return ``(term, occurrences)`` for each distinct term, with ``term`` as a binary column."""

    def count_batch(batch: pa.RecordBatch) -> Sequence:
        terms = [
            tokenize(Packed.of_bytes(chunk["text"]))[0]
            for chunk in split_batches([batch], "text", BATCH_BYTES)
        ]
        return pc.value_counts(pa.chunked_array(terms)).flatten()

    counts = map_batches(
        docs.select("text"),
        count_batch,
        "term binary, occurrences long",
        limit=24 * BATCH_BYTES,
    )
    return counts.groupBy("term").agg(F.sum("occurrences").alias("occurrences"))


def sum_over_terms(
    docs: DataFrame,
    tokenize: Splitter,
    vocabulary: DataFrame,
    max_common_terms: int = MAX_COMMON_TERMS,
    encode: TermEncoder | None = None,
) -> TermSums:
    """Join each document's term frequencies to a materialized ``(term, occurrences, value)`` table.

    Both results keep all columns of ``docs`` except ``text``. ``sums`` adds ``n_terms``, ``n_listed``
    (terms found in the vocabulary) and ``total`` (the sum of their values), counting every occurrence.
    ``spelled`` adds the ``ids`` produced by ``encode``, computed in the same pass to avoid a second scan.
    """
    is_common = _common_terms_predicate(vocabulary, max_common_terms)
    common_table = (
        vocabulary.where(is_common)
        .select("term", col("value").cast("double"))
        .toArrow()
    )
    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        (
            common_table["term"].combine_chunks().cast(pa.large_binary()),
            common_table["value"].to_numpy(),
        )
    )
    passthrough = docs.drop("text")

    def sum_batch(batch: pa.RecordBatch) -> Sequence:
        terms, offsets = tokenize(Packed.of_bytes(batch["text"]))
        encoded = terms.dictionary_encode()
        pairs, frequencies = np.unique(
            offsets_to_row_indices(offsets) << 32 | encoded.indices.to_numpy(),
            return_counts=True,
        )
        row_indices = pairs >> 32
        term_indices = pairs & 0xFFFFFFFF

        common_terms, values = common_broadcast.value
        lookup_indices = (
            pc.index_in(encoded.dictionary, common_terms)
            .fill_null(-1)
            .to_numpy()[term_indices]
        )
        is_hit = lookup_indices >= 0
        is_miss = lookup_indices < 0
        rare_terms = pa.StructArray.from_arrays(
            [encoded.dictionary.take(term_indices[is_miss]), frequencies[is_miss]],
            ["term", "frequency"],
        )
        return (
            *batch.drop_columns("text").columns,
            np.diff(offsets),
            np.bincount(row_indices[is_hit], frequencies[is_hit], len(batch)).astype(
                np.int64
            ),
            np.bincount(
                row_indices[is_hit],
                frequencies[is_hit] * values[lookup_indices[is_hit]],
                len(batch),
            ),
            pa.ListArray.from_arrays(
                np.searchsorted(row_indices[is_miss], np.arange(len(offsets))),
                rare_terms,
            ),
            encode(encoded, offsets) if encode else pa.nulls(len(batch)),
        )

    sums_ddl = "n_terms long, n_listed long, total double, rare array<struct<term: binary, frequency: int>>"
    scanned = map_batches(
        docs,
        sum_batch,
        f"{passthrough.schema.toDDL()}, {sums_ddl}, ids binary",
        limit=6 * BATCH_BYTES,
    )
    partial_sums = materialize(scanned.withColumn("row", monotonically_increasing_id()))
    rare_sums = (
        partial_sums.select("row", inline("rare"))
        .join(vocabulary.where(f"NOT ({is_common})"), "term")
        .groupBy("row")
        .agg(
            F.sum("frequency").alias("rare_listed"),
            F.sum(expr("frequency * double(value)")).alias("rare_total"),
        )
    )
    totals = partial_sums.join(rare_sums, "row", "left").selectExpr(
        *passthrough.columns,
        "n_terms",
        "n_listed + ifnull(rare_listed, 0) AS n_listed",
        "total + ifnull(rare_total, 0) AS total",
    )
    return TermSums(totals, partial_sums.select(*passthrough.columns, "ids"))


def _common_terms_predicate(vocabulary: DataFrame, limit: int) -> str:
    """Build a SQL predicate for at most ``limit`` of the most frequent terms, using a histogram to avoid a sort."""
    is_short = f"length(term) <= {MAX_COMMON_BYTES}"
    bucket_expr = "floor(4 * log2(occurrences))"
    histogram = vocabulary.where(is_short).groupBy(expr(bucket_expr)).count().collect()
    for bucket, term_count in sorted(histogram, reverse=True):
        if (limit := limit - term_count) < 0:
            return f"{is_short} AND {bucket_expr} > {bucket}"
    return is_short
