"""Detect and remove benchmark contamination in training documents.

Texts are normalised to lowercase alphanumeric words. An *n-gram* is ``width`` consecutive words of a
benchmark item, or the whole item if it is shorter; an item without words has none. The n-gram hashes
are broadcast, every word sequence in a document is looked up, and each hit is verified word by word,
so hash collisions cannot cause false positives. The corpus is scanned once, without a shuffle.

A benchmark larger than ``max_bytes`` is split into shards of at most that size, with one scan per shard.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from bincard.llm.arrays import (
    Packed,
    mixed,
    offsets_to_row_indices,
    concat_ranges,
    rolling_hashes,
    row_sums,
    run_starts,
)
from bincard.llm.documents import (
    join_findings,
    with_isolated_columns,
    map_batches,
    text_key,
)
from bincard.llm.spans import SPANS_TYPE, Spans, remove_spans
from bincard.llm.words import ALPHANUMERIC_PATTERN, Words
from bincard.scratch import materialize

WINDOW_WORDS = 10
# Maximum benchmark text per broadcast. Its index takes about seven times as much memory.
MAX_BENCHMARK_BYTES = 16 << 20

# Fixed overhead added to each item's size, so that the byte limit also bounds the item count.
_BYTES_PER_ITEM = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Report each document's overlap with the ``(item_id, text)`` rows of ``benchmark``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching n-gram), ``item_ids``
    (the matched items, as sorted, distinct strings) and the byte ``spans`` of the matched words, for
    every row of ``docs``. Null or empty text has no words. An item with a null id produces hits but
    is not listed; duplicate items count once; an empty benchmark matches nothing.
    """

    def build_report(
        batch: pa.RecordBatch, texts: Packed, words: Words, hits: _Hits
    ) -> Sequence:
        word_spans = Spans.merging(hits.starts, hits.ends, words.offsets)
        n_hit = row_sums(word_spans.covered(len(words.starts)), words.offsets)
        spans = _to_byte_spans(word_spans, words).to_lists(texts.offsets)
        return (
            batch["doc_id"],
            words.counts,
            n_hit,
            _collect_item_ids(hits, words),
            spans,
        )

    schema = f"doc_id long, n_words long, n_hit long, item_ids array<string>, spans {SPANS_TYPE}"
    return _scan_documents(
        docs.select("doc_id", "text"),
        _shard_benchmark(benchmark, max_bytes),
        width,
        build_report,
        schema,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark n-gram, unchanged. Null and empty texts are kept."""

    def filter_batch(
        batch: pa.RecordBatch, texts: Packed, words: Words, hits: _Hits
    ) -> Sequence:
        contaminated = Spans.merging(hits.starts, hits.ends, words.offsets).rows
        return batch.filter(~np.isin(np.arange(len(batch)), contaminated)).columns

    shards = _shard_benchmark(benchmark, max_bytes)
    return with_isolated_columns(
        docs, lambda df: _scan_documents(df, shards, width, filter_batch, df.schema)
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Remove every span of matched words from ``docs``, dropping documents that consist entirely of one.

    Matching runs on the input only and is not repeated after removal. Other rows, including null and
    empty texts, are unchanged.
    """

    def remove_hits(
        batch: pa.RecordBatch, texts: Packed, words: Words, hits: _Hits
    ) -> Sequence:
        word_spans = Spans.merging(hits.starts, hits.ends, words.offsets)
        return remove_spans(batch, texts, _to_byte_spans(word_spans, words)).columns

    shards = _shard_benchmark(benchmark, max_bytes)
    return with_isolated_columns(
        docs, lambda df: _scan_documents(df, shards, width, remove_hits, df.schema)
    )


class _Hits(NamedTuple):
    """N-gram matches, as start and end word indices within a batch and the matching benchmark item ids."""

    starts: np.ndarray
    ends: np.ndarray
    item_ids: pa.Array

    @classmethod
    def joining(cls, parts: list["_Hits"]) -> "_Hits":
        empty = cls(
            np.empty(0, np.int64), np.empty(0, np.int64), pa.array([], pa.string())
        )
        starts, ends, item_ids = zip(empty, *parts)
        return cls(
            np.concatenate(starts), np.concatenate(ends), pa.concat_arrays(item_ids)
        )


def _shard_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the benchmark until each shard, excluding its largest item, is at most ``max_bytes``."""
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .where("text <> ''")
        .distinct()
    )
    size = octet_length(concat_ws("", "item_id", "text")) + _BYTES_PER_ITEM
    for shard_bits in count():
        shard = pmod(xxhash64("item_id", "text"), lit(1 << shard_bits))
        sizes = items.groupBy(shard).agg((F.sum(size) - F.max(size)).alias("size"))
        if sizes.where(col("size") > max_bytes).isEmpty():
            return [
                items.where(shard == shard_id) for shard_id in range(1 << shard_bits)
            ]


def _scan_documents(
    docs: DataFrame,
    shards: list[DataFrame],
    width: int,
    process_hits: Callable,
    schema: str | StructType,
) -> DataFrame:
    """Call ``process_hits(batch, texts, words, hits)`` on each document batch, with the hits from all shards."""
    if width < 1:
        raise ValueError("a window needs at least one word")
    columns, (*earlier_shards, last_shard) = docs.columns, shards
    if earlier_shards:
        earlier_hits = reduce(
            DataFrame.union,
            (_materialize_hits(docs, shard, width) for shard in earlier_shards),
        )
        hits_agg = collect_set(struct("start", "end", "item_id")).alias("earlier_hits")
        docs = join_findings(
            docs, earlier_hits.groupBy("doc_id", "text_key").agg(hits_agg)
        )
    index_bc = _broadcast_index(last_shard, width)

    def scan_batch(batch: pa.RecordBatch) -> Sequence:
        texts = Packed.of_bytes(batch["text"])
        words = Words.of(texts, ALPHANUMERIC_PATTERN)
        hits = _find_hits(words, **index_bc.value)
        if "earlier_hits" in batch.schema.names:
            row_offsets = words.offsets[
                batch["earlier_hits"].value_parent_indices().to_numpy()
            ]
            starts, ends, item_ids = batch["earlier_hits"].flatten().flatten()
            stored_hits = _Hits(
                row_offsets + starts.to_numpy(),
                row_offsets + ends.to_numpy(),
                item_ids.cast(pa.string()),
            )
            hits = _Hits.joining([hits, stored_hits])
        return process_hits(batch.select(columns), texts, words, hits)

    return map_batches(docs, scan_batch, schema)


def _materialize_hits(docs: DataFrame, shard: DataFrame, width: int) -> DataFrame:
    index_bc = _broadcast_index(shard, width)

    def scan_batch(batch: pa.RecordBatch) -> Sequence:
        words = Words.of(Packed.of_bytes(batch["text"]), ALPHANUMERIC_PATTERN)
        starts, ends, item_ids = _find_hits(words, **index_bc.value)
        rows = offsets_to_row_indices(words.offsets)[starts]
        keys = batch.select(["doc_id", "text_key"]).take(rows)
        row_offsets = words.offsets[rows]
        return *keys.columns, starts - row_offsets, ends - row_offsets, item_ids

    schema = "doc_id long, text_key long, start long, end long, item_id string"
    hits = materialize(
        map_batches(docs.select("doc_id", text_key(), "text"), scan_batch, schema)
    )
    index_bc.destroy()
    return hits


def _broadcast_index(items: DataFrame, width: int) -> Broadcast:
    """Broadcast the items' words and, per n-gram length, sorted hashes with a single-hash Bloom filter."""
    table = items.toArrow()
    words = Words.of(
        Packed.of_bytes(table["text"].combine_chunks()), ALPHANUMERIC_PATTERN
    )
    item_words = words.letters.to_binary()
    word_hashes = words.hashes()
    item_indices = offsets_to_row_indices(words.offsets)
    lengths = np.minimum(words.counts, width)

    hash_sets = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        has_length = lengths == length
        positions = concat_ranges(
            words.offsets[:-1][has_length], words.counts[has_length] - length + 1
        )
        hashes = mixed(rolling_hashes(word_hashes, length)[positions])
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        positions = positions[order]
        keep_mask = run_starts(hashes, item_indices[positions])
        duplicates = np.flatnonzero(~keep_mask)
        keep_mask[duplicates] = ~_words_equal(
            item_words,
            positions[duplicates],
            item_words,
            positions[duplicates - 1],
            length,
        )
        bloom_filter = np.zeros(4 << len(hashes).bit_length(), bool)
        bloom_filter[hashes.view(np.int64) & (len(bloom_filter) - 1)] = True
        hash_sets[length] = bloom_filter, hashes[keep_mask], positions[keep_mask]

    item_ids = table["item_id"].combine_chunks().cast(pa.string())
    index = {
        "hash_sets": hash_sets,
        "item_words": item_words,
        "item_offsets": words.offsets,
        "item_ids": item_ids,
    }
    return items.sparkSession.sparkContext.broadcast(index)


def _find_hits(
    words: Words,
    hash_sets: dict,
    item_words: pa.Array,
    item_offsets: np.ndarray,
    item_ids: pa.Array,
) -> _Hits:
    word_hashes = words.hashes()
    doc_words = words.letters.to_binary()
    text_ends = np.repeat(words.offsets[1:], words.counts)
    hits = []
    for length, (bloom_filter, item_hashes, positions) in hash_sets.items():
        hashes = mixed(rolling_hashes(word_hashes, length))
        starts = np.flatnonzero(
            bloom_filter[hashes.view(np.int64) & (len(bloom_filter) - 1)]
        )
        starts = starts[starts + length <= text_ends[starts]]
        low, high = (
            np.searchsorted(item_hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        starts, item_starts = (
            np.repeat(starts, high - low),
            positions[concat_ranges(low, high - low)],
        )
        is_match = _words_equal(doc_words, starts, item_words, item_starts, length)
        item_indices = (
            np.searchsorted(item_offsets, item_starts[is_match], side="right") - 1
        )
        hits.append(
            _Hits(
                starts[is_match], starts[is_match] + length, item_ids.take(item_indices)
            )
        )
    return _Hits.joining(hits)


def _words_equal(
    left: pa.Array,
    left_starts: np.ndarray,
    right: pa.Array,
    right_starts: np.ndarray,
    length: int,
):
    matches = (
        pc.equal(left.take(left_starts + offset), right.take(right_starts + offset))
        for offset in range(length)
    )
    return reduce(pc.and_, matches).to_numpy(zero_copy_only=False)


def _to_byte_spans(word_spans: Spans, words: Words) -> Spans:
    return Spans(
        word_spans.rows,
        words.starts[word_spans.starts],
        words.ends[word_spans.ends - 1],
    )


def _collect_item_ids(hits: _Hits, words: Words) -> pa.ListArray:
    rows = np.searchsorted(words.offsets, hits.starts, side="right") - 1
    pairs = pa.table({"row": rows, "item": hits.item_ids}).drop_null()
    pairs = pairs.group_by(["row", "item"], use_threads=False).aggregate([])
    pairs = pairs.sort_by([("row", "ascending"), ("item", "ascending")])
    offsets = np.searchsorted(pairs["row"].to_numpy(), np.arange(len(words.offsets)))
    return pa.ListArray.from_arrays(offsets, pairs["item"].combine_chunks())
