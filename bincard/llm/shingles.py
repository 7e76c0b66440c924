"""Word shingle sets, sorted in a global order that puts rare shingles first.

A shingle is a 58-bit hash of its words with its log frequency in the higher bits, so a numeric sort
orders shingles by frequency. Any fixed order yields the same matching pairs, but a good one keeps
boilerplate out of the set prefixes, where it would make unrelated documents candidate pairs.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, log2

from bincard.llm.arrays import Packed, mixed, rolling_hashes, run_starts
from bincard.llm.documents import BATCH_BYTES, map_batches
from bincard.llm.words import NON_WHITESPACE_PATTERN, Words

# Log frequencies are stored in this many one-byte hash buckets, regardless of corpus size.
FREQUENCY_BUCKETS = 1 << 21

_HASH_BITS, _TOP_GRADE = 58, 31


def shingle_sets(
    texts: pa.Array, width: int, log_freqs: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingles. A shorter text yields one if it has any words."""

    def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
        hashes = (
            mixed(rolling_hashes(word_hashes, width)) >> np.uint64(64 - _HASH_BITS)
        ).view(np.int64)
        if log_freqs is None:
            return hashes
        return (
            hashes
            | log_freqs.take(hashes & (FREQUENCY_BUCKETS - 1)).astype(np.int64)
            << _HASH_BITS
        )

    words = Words.of(Packed.of_bytes(texts), NON_WHITESPACE_PATTERN)
    word_hashes = words.hashes()
    all_shingles = hash_shingles(word_hashes, width)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            doc_shingles = np.sort(all_shingles[start : end - width + 1])
            sets.append(doc_shingles[run_starts(doc_shingles)])
        else:
            sets.append(hash_shingles(word_hashes[start:end], max(end - start, 1)))
    return sets


def estimate_shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """Estimate, per bucket, the log2 of the number of distinct sets containing its most frequent shingle.

    All documents are read, but a batch emits only the shingles it sees at least twice. This captures
    any shingle frequent enough to matter, while the vast majority are never shuffled.
    """

    def count_repeated_shingles(batch: pa.RecordBatch) -> Sequence:
        distinct_sets = {
            shingles.tobytes() for shingles in shingle_sets(batch["text"], width)
        }
        shingles, counts = np.unique(
            np.frombuffer(b"".join(distinct_sets), np.int64), return_counts=True
        )
        return shingles[counts > 1], counts[counts > 1]

    batch_counts = map_batches(
        docs.select("text"),
        count_repeated_shingles,
        "shingle long, sets long",
        limit=4 * BATCH_BYTES,
    )
    totals = batch_counts.groupBy("shingle").agg(F.sum("sets").alias("sets"))
    bucket_log_freqs = totals.groupBy(
        (col("shingle") % FREQUENCY_BUCKETS).cast("int")
    ).agg(least(log2(F.max("sets")), lit(_TOP_GRADE)).cast("byte"))
    buckets, values = bucket_log_freqs.toArrow().columns
    log_freqs = np.zeros(FREQUENCY_BUCKETS, np.uint8)
    log_freqs[buckets.to_numpy()] = values.to_numpy()
    return log_freqs
