"""Exact, byte-level substring deduplication using suffix arrays.

A byte is removed if it lies in a ``length``-byte substring that also starts earlier, either in a document
with a smaller ``doc_id`` or in the same document. Substrings never cross documents, may overlap, and are
matched against the original input. The first occurrence of a passage is therefore kept.

A suffix array of the whole corpus would not fit in one task, so suffixes are sharded by anchor
(see ``fragments``), which co-locates identical substrings:

1. Count the anchors. A suffix whose anchor occurs only once cannot match and is not shuffled.
2. Shuffle the rest to their shards. Fragments are deduplicated map-side, and the suffixes of a hot
   anchor are spread over many shards, so no passage or group of duplicates causes skew.
3. Each shard inserts its suffixes in corpus order, batch by batch, into size-tiered suffix
   arrays (see ``suffix_index``), which report the suffixes that match an earlier one.

Hashes are used only for partitioning. Matches are determined by comparing bytes.

For incremental runs, earlier suffixes are stored in a ``SuffixArchive``. Those that share an anchor with
the new batch are indexed first, so the result equals that of a single run over all batches in order.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from bincard.llm.arrays import Packed
from bincard.llm.documents import (
    join_findings,
    with_isolated_columns,
    map_batches,
    text_key,
)
from bincard.llm.fragments import (
    FRAGMENT_SCHEMA,
    Fragments,
    deduplicate_fragments,
    pack_masks,
    replace_columns,
    partition_windows,
    unpack_masks,
)
from bincard.llm.spans import SPANS_TYPE, Spans, remove_spans
from bincard.llm.suffix_archive import SuffixArchive
from bincard.llm.suffix_index import SuffixIndex
from bincard.operators.joins import skew_join
from bincard.scratch import materialize, materialized

MIN_BYTES = 100
# Target number of fragments per shard, and the batch size for indexing their suffixes.
SHARD_FRAGMENTS = 8_192

# Sentinel id, key and start for archived fragments, so that they sort before all documents.
_MIN_INT64 = np.iinfo(np.int64).min


def find_repeats(
    docs: DataFrame,
    length: int = MIN_BYTES,
    shard_size: int = SHARD_FRAGMENTS,
    archive: SuffixArchive | None = None,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)`` per row: the merged byte ranges to remove, and the remaining bytes.

    ``kept`` is binary because a span may end mid-character. Null texts are treated as empty, and texts under
    ``length`` bytes are unchanged. Rows with the same id and text count as one document and get the same
    result. Null ids sort last, and different texts with the same id are ordered deterministically by hash.
    Substrings in ``archive`` precede all documents regardless of id. The archive is not modified.
    """

    def build_report(batch: pa.RecordBatch, texts: Packed, spans: Spans) -> Sequence:
        remaining = texts.where(~spans.covered(len(texts.values)))
        return (
            batch["doc_id"],
            texts.lengths,
            spans.to_lists(texts.offsets),
            remaining.to_binary(),
        )

    schema = f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary"
    return _map_with_repeats(
        docs.select("doc_id", "text"), length, shard_size, archive, build_report, schema
    )


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_BYTES,
    shard_size: int = SHARD_FRAGMENTS,
    archive: SuffixArchive | None = None,
) -> DataFrame:
    """Remove from ``docs`` every character that overlaps a span found by :func:`find_repeats`.

    Documents that become empty are dropped. Rows without repeats, including null and empty texts, are unchanged.
    """

    def clean_batch(batch: pa.RecordBatch, texts: Packed, spans: Spans) -> Sequence:
        return remove_spans(batch, texts, spans).columns

    return with_isolated_columns(
        docs,
        lambda df: _map_with_repeats(
            df, length, shard_size, archive, clean_batch, df.schema
        ),
    )


def _map_with_repeats(
    docs: DataFrame,
    length: int,
    shard_size: int,
    archive: SuffixArchive | None,
    batch_fn: Callable,
    schema: str | StructType,
) -> DataFrame:
    """Call ``batch_fn(batch, texts, spans)`` on every batch of documents with its repeated spans."""
    if length < 1:
        raise ValueError("a repeat needs at least one byte")
    if archive and archive.length != length:
        raise ValueError(
            f"the archive holds strings of {archive.length} bytes, not {length}"
        )
    columns = docs.columns
    keyed_docs = docs.select(col("doc_id").cast("long"), text_key(), "text")

    def process_batch(batch: pa.RecordBatch) -> Sequence:
        texts = Packed.of_bytes(batch["text"])
        row_starts = texts.offsets[batch["repeats"].value_parent_indices().to_numpy()]
        starts, ends = (
            row_starts + field.to_numpy()
            for field in batch["repeats"].flatten().flatten()
        )
        return batch_fn(
            batch.select(columns), texts, Spans.merging(starts, ends, texts.offsets)
        )

    return map_batches(
        join_findings(
            docs, _find_repeated_spans(keyed_docs, length, shard_size, archive)
        ),
        process_batch,
        schema,
    )


@materialized
def _find_repeated_spans(
    docs: DataFrame, length: int, shard_size: int, archive: SuffixArchive | None
) -> DataFrame:
    """Return ``(doc_id, text_key, repeats)`` with the unmerged repeated spans of each document that has any."""

    def route_fragments(batch: pa.RecordBatch) -> Sequence:
        anchors, slice_counts = (
            field.to_numpy()
            for field in batch["shared"].flatten().sort(by="anchor").flatten()
        )
        texts = Packed.of_bytes(batch["text"])
        fragments = Fragments.of(texts, length)
        fragments = fragments.where(
            anchors.take(np.searchsorted(anchors, fragments.anchors), mode="clip")
            == fragments.anchors
        )
        unique, duplicates = deduplicate_fragments(
            fragments.to_batch(batch, texts, length)
        )
        unique = partition_windows(
            unique,
            slice_counts[np.searchsorted(anchors, unique["route"].to_numpy())],
            length,
        )
        # Duplicates are already known to be repeats, so they can pass through any shard without their bytes.
        passthrough_routes = (
            duplicates["text_key"].to_numpy() + duplicates["start"].to_numpy()
        )
        duplicates = replace_columns(
            duplicates,
            route=passthrough_routes,
            bytes=pa.nulls(len(duplicates), unique["bytes"].type),
        )
        return pa.concat_batches([unique, duplicates]).columns

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            unique, duplicates = deduplicate_fragments(
                pa.concat_batches([*buffered, batch.filter(batch["bytes"].is_valid())])
            )
            buffered = [unique]
            yield _masks_to_spans(
                pa.concat_batches([duplicates, batch.filter(batch["bytes"].is_null())]),
                length,
            )
        for unique in buffered:
            yield _masks_to_spans(
                _mask_repeated_windows(unique, length, shard_size), length
            )

    shared_anchors = _shared_anchors(docs, length, shard_size, archive)
    n_fragments = shared_anchors.agg(F.sum("fragments")).first()[0] or 0
    routed = map_batches(
        docs.join(shared_anchors, "text_key"), route_fragments, FRAGMENT_SCHEMA
    )
    if archive:
        archived = _select_archived_fragments(
            archive.read(), shared_anchors.select(inline("shared")).distinct(), length
        )
        routed = routed.union(archived)
        n_fragments = n_fragments + archived.count()
    spans = (
        routed.withColumn(
            "shard", pmod(xxhash64("route"), lit(n_fragments // shard_size + 1))
        )
        .groupBy("shard")
        .applyInArrow(search_shard, "doc_id long, text_key long, start long, end long")
        .where("start >= 0")
    )
    return spans.groupBy("doc_id", "text_key").agg(
        collect_set(struct("start", "end")).alias("repeats")
    )


@materialized
def _select_archived_fragments(
    archived: DataFrame, anchors: DataFrame, length: int
) -> DataFrame:
    """Select archived fragments matching ``anchors``, partitioned over each anchor's ``slices`` like new fragments."""

    def route_fragments(batch: pa.RecordBatch) -> Sequence:
        position_cols = dict.fromkeys(
            ("doc_id", "text_key", "start"), np.full(len(batch), _MIN_INT64)
        )
        content_cols = {
            name: batch[name] for name in ("mask", "route", "periodic", "bytes")
        }
        return partition_windows(
            pa.record_batch(position_cols | content_cols),
            batch["slices"].to_numpy(),
            length,
        ).columns

    matched = skew_join(archived, anchors, ["anchor"], "inner").withColumnRenamed(
        "anchor", "route"
    )
    return map_batches(matched, route_fragments, FRAGMENT_SCHEMA, column="bytes")


@materialized
def _shared_anchors(
    docs: DataFrame, length: int, shard_size: int, archive: SuffixArchive | None
) -> DataFrame:
    """Return, per ``text_key``, its anchors that occur more than once and the number of slices each needs."""

    def extract_anchors(batch: pa.RecordBatch) -> Sequence:
        fragments = Fragments.of(Packed.of_bytes(batch["text"]), length)
        indices = np.repeat(np.arange(len(fragments.rows)), 1 + fragments.periodic)
        return (
            batch["text_key"].take(fragments.rows[indices]),
            fragments.anchors[indices],
        )

    anchors = materialize(
        map_batches(docs.drop("doc_id"), extract_anchors, "text_key long, anchor long")
    )
    occurrences = anchors.select("anchor")
    if archive:
        occurrences = occurrences.union(
            skew_join(
                archive.read().select("anchor"),
                occurrences.distinct(),
                ["anchor"],
                "semi",
            )
        )
    n_slices = ceil(2 * col("count") / shard_size).cast("int").alias("slices")
    repeated = materialize(
        occurrences.groupBy("anchor")
        .count()
        .where("count > 1")
        .select("anchor", n_slices)
    )
    return (
        anchors.join(repeated, "anchor")
        .groupBy("text_key")
        .agg(
            collect_set(struct("anchor", "slices")).alias("shared"),
            count("*").alias("fragments"),
        )
    )


def _mask_repeated_windows(
    fragments: pa.RecordBatch, length: int, batch_size: int
) -> pa.RecordBatch:
    """Restrict each mask to the windows that repeat an earlier one. Expects distinct fragments in corpus order."""
    _, route_indices, route_counts = np.unique(
        fragments["route"].to_numpy(), return_inverse=True, return_counts=True
    )
    fragments = fragments.filter(
        (route_counts[route_indices] > 1)
        | fragments["periodic"].to_numpy(zero_copy_only=False)
    )
    content = Packed.of_bytes(fragments["bytes"])
    windows = unpack_masks(fragments["mask"])
    rows, offsets = np.nonzero(windows)
    index = SuffixIndex(content.values, length)
    for start in range(0, len(rows), batch_size):
        batch_rows = rows[start : start + batch_size]
        batch_offsets = offsets[start : start + batch_size]
        windows[batch_rows, batch_offsets] = index.add(
            content.offsets[batch_rows] + batch_offsets
        )
    return replace_columns(fragments, mask=pack_masks(windows))


def _masks_to_spans(fragments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Convert each run of consecutive masked windows to the byte range it covers."""
    rows, boundaries = np.nonzero(
        np.diff(unpack_masks(fragments["mask"]), prepend=False, append=False)
    )
    positions = fragments.select(["doc_id", "text_key", "start"]).take(rows[::2])
    fragment_starts = positions["start"].to_numpy()
    return replace_columns(
        positions,
        start=fragment_starts + boundaries[::2],
        end=fragment_starts + boundaries[1::2] + length - 1,
    )
