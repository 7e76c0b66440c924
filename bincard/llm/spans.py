"""Utilities for merging, reporting and removing byte ranges in a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bincard.llm.arrays import Packed, run_starts

# Zero-based byte offsets into the UTF-8 encoded text; the end is exclusive.
SPANS_TYPE = "array<struct<start: long, end: long>>"


class Spans(NamedTuple):
    """Sorted, disjoint ranges over the values of packed rows. No range crosses a row boundary."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def merging(
        cls, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
    ) -> "Spans":
        """Merge overlapping or adjacent ranges within each row."""
        order = np.argsort(starts)
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        rows = np.searchsorted(offsets, starts, side="right") - 1
        is_span_start = run_starts(rows)
        is_span_start[1:] |= starts[1:] > ends[:-1]
        return cls(
            rows[is_span_start], starts[is_span_start], ends[np.roll(is_span_start, -1)]
        )

    def covered(self, size: int) -> np.ndarray:
        boundaries = np.column_stack((self.starts, self.ends)).ravel()
        return np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 1,
            np.diff(boundaries, prepend=0, append=size),
        )

    def to_lists(self, offsets: np.ndarray) -> pa.ListArray:
        """Return each row's spans, with offsets relative to the start of the row."""
        row_starts = offsets[self.rows]
        spans = pa.StructArray.from_arrays(
            [self.starts - row_starts, self.ends - row_starts], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(self.rows, np.arange(len(offsets))), spans
        )


def remove_spans(docs: pa.RecordBatch, texts: Packed, spans: Spans) -> pa.RecordBatch:
    """Remove every character that overlaps a span, and drop documents that become empty.

    The ``n_chars`` column is updated if present. Documents without spans are unchanged.
    """
    is_continuation = np.append(texts.values & 0xC0 == 0x80, False)
    is_continuation[texts.offsets] = False
    starts, ends = spans.starts, spans.ends
    while is_continuation[starts].any() or is_continuation[ends].any():
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    remaining = texts.where(
        ~Spans.merging(starts, ends, texts.offsets).covered(len(texts.values))
    )

    changed = remaining.lengths < texts.lengths
    cleaned_texts = remaining.to_binary().view(pa.large_string())
    columns = dict(zip(docs.schema.names, docs.columns))
    for name, values in (
        ("text", cleaned_texts),
        ("n_chars", pc.utf8_length(cleaned_texts)),
    ):
        if name in columns:
            columns[name] = pc.if_else(
                changed, values.cast(columns[name].type), columns[name]
            )
    return pa.record_batch(columns).filter(~changed | (remaining.lengths > 0))
