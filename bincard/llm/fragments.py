"""Split texts into fragments so that identical substrings are shuffled to the same partition.

A *window* is a substring of ``length`` bytes. Its *anchor* is its minimizer, the smallest hash of its
k-grams, so identical windows have the same anchor regardless of position. Adjacent windows usually
share an anchor and are shuffled together as a *fragment*: a slice of the text, plus a bitmask of the
windows in that slice that belong to the fragment.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bincard.llm.arrays import (
    Packed,
    mixed,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    rolling_minima,
    run_starts,
)

FRAGMENT_SCHEMA = "doc_id long, text_key long, start long, mask long, route long, periodic boolean, bytes binary"
MASK_BITS = 64

_CORPUS_ORDER = [
    ("doc_id", "ascending"),
    ("text_key", "ascending"),
    ("start", "ascending"),
]
# Number of windows hashed per block, sized to fit in the CPU cache.
_BLOCK_SIZE = 1 << 15


class Fragments(NamedTuple):
    """Fragment positions within a batch. Only ``periodic`` fragments can contain duplicate windows."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray

    @classmethod
    def of(cls, texts: Packed, length: int) -> "Fragments":
        """Split ``texts`` so that every window belongs to exactly one fragment."""
        anchor_starts, anchors, recurrences = _anchor_runs(texts.values, length)
        boundaries = np.sort(
            np.concatenate((anchor_starts, texts.offsets[:-1][texts.lengths >= length]))
        )
        rows = np.searchsorted(texts.offsets, boundaries, side="right") - 1
        ends = np.minimum(
            np.append(boundaries, len(texts.values))[1:],
            texts.offsets[rows + 1] - length + 1,
        )

        fragment_counts = np.maximum(ends - boundaries + MASK_BITS - 1, 0) // MASK_BITS
        run_ids = np.repeat(np.arange(len(boundaries)), fragment_counts)
        starts = boundaries[run_ids] + MASK_BITS * concat_ranges(
            np.zeros_like(fragment_counts), fragment_counts
        )
        window_counts = np.minimum(ends[run_ids] - starts, MASK_BITS)
        periodic = np.searchsorted(recurrences, starts) < np.searchsorted(
            recurrences, starts + window_counts - 1
        )
        return cls(
            rows[run_ids],
            starts,
            window_counts,
            anchors[np.searchsorted(anchor_starts, starts, "right") - 1],
            periodic,
        )

    def where(self, mask: np.ndarray) -> "Fragments":
        return Fragments(*(field[mask] for field in self))

    def to_batch(
        self, docs: pa.RecordBatch, texts: Packed, length: int
    ) -> pa.RecordBatch:
        """Build a ``FRAGMENT_SCHEMA`` batch, using each anchor as the partition key (``route``)."""
        sizes = self.windows + length - 1
        columns = {
            "doc_id": docs["doc_id"].take(self.rows),
            "text_key": docs["text_key"].take(self.rows),
            "start": self.starts - texts.offsets[self.rows],
            "mask": (
                ~np.uint64(0) >> (MASK_BITS - self.windows).astype(np.uint64)
            ).view(np.int64),
            "route": self.anchors,
            "periodic": self.periodic,
            "bytes": Packed(
                texts.values[concat_ranges(self.starts, sizes)],
                lengths_to_offsets(sizes),
            ).to_binary(),
        }
        return pa.record_batch(columns)


def unpack_masks(masks: pa.Array) -> np.ndarray:
    return (
        np.unpackbits(masks.to_numpy().view(np.uint8), bitorder="little")
        .view(bool)
        .reshape(-1, MASK_BITS)
    )


def pack_masks(window_flags: np.ndarray) -> np.ndarray:
    return np.packbits(window_flags, bitorder="little").view(np.int64)


def replace_columns(fragments: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(
        dict(zip(fragments.schema.names, fragments.columns)) | columns
    )


def deduplicate_fragments(
    fragments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split fragments into first occurrences, in corpus order, and their later exact duplicates.

    A duplicate at the same position as the first occurrence comes from a duplicate row and is omitted from both.
    """
    fragments = fragments.sort_by(_CORPUS_ORDER)
    position_rank = np.cumsum(
        run_starts(
            *(fragments[name].fill_null(0).to_numpy() for name, _ in _CORPUS_ORDER)
        )
    )
    content_keys = (
        pc.dictionary_encode(fragments["bytes"]).indices.to_numpy(),
        fragments["mask"].to_numpy(),
    )
    order = np.lexsort(content_keys)
    is_first = run_starts(*(key[order] for key in content_keys))
    first_indices = order[is_first]
    is_duplicate = (
        position_rank[order] > position_rank[first_indices[np.cumsum(is_first) - 1]]
    )
    return fragments.take(np.sort(first_indices)), fragments.take(order[is_duplicate])


def partition_windows(
    fragments: pa.RecordBatch, bucket_counts: np.ndarray, length: int
) -> pa.RecordBatch:
    """Salt hot partition keys by spreading each fragment's windows over ``bucket_counts`` buckets by full-window hash."""
    hot, bucket_counts, unsalted = (
        fragments.filter(bucket_counts > 1),
        bucket_counts[bucket_counts > 1],
        fragments.filter(bucket_counts <= 1),
    )
    content = Packed.of_bytes(hot["bytes"])
    rows, window_offsets = np.nonzero(unpack_masks(hot["mask"]))
    hashes = mixed(
        rolling_hashes(content.values, length)[content.offsets[rows] + window_offsets]
    )
    bucket_keys, bucket_indices = np.unique(
        rows << 32 | hashes.view(np.int64) % bucket_counts[rows], return_inverse=True
    )
    window_flags = np.zeros((len(bucket_keys), MASK_BITS), bool)
    window_flags[bucket_indices, window_offsets] = True
    salted = hot.take(bucket_keys >> 32)
    routes = salted["route"].to_numpy() + (bucket_keys & 0xFFFFFFFF)
    return pa.concat_batches(
        [unsalted, replace_columns(salted, mask=pack_masks(window_flags), route=routes)]
    )


def _anchor_runs(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, the new anchors, and the positions where it recurs.

    An anchor recurs when a window starts with it and the next window has the same anchor. If a run contains
    two identical windows, the text between them is periodic, so there must be a recurrence between them.
    """
    kgram_length = max(2 * length // 5, 1)
    block_results = [
        (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))
    ]
    for offset in range(0, len(data) - length + 1, _BLOCK_SIZE):
        hashes = rolling_hashes(
            data[offset : offset + _BLOCK_SIZE + length], kgram_length
        )
        anchors = rolling_minima(hashes, length - kgram_length + 1)
        is_run_start = run_starts(anchors)
        recurs = (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_run_start[1:]
        block_results.append(
            (
                offset + np.flatnonzero(is_run_start),
                anchors[is_run_start],
                offset + np.flatnonzero(recurs),
            )
        )
    starts, anchors, recurrences = map(np.concatenate, zip(*block_results))
    is_run_start = run_starts(anchors)
    return (
        starts[is_run_start],
        mixed(anchors[is_run_start]).view(np.int64),
        recurrences,
    )
