"""Ragged arrays stored as flat NumPy arrays, for vectorized processing of text batches."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_CONSTANTS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class Packed(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Packed":
        """Pack the bytes of an Arrow string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.ListArray) -> "Packed":
        """Pack a numeric Arrow list column. Nulls become empty rows."""
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def of_rows(cls, rows: list[np.ndarray]) -> "Packed":
        return cls(np.concatenate(rows), lengths_to_offsets([len(row) for row in rows]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def where(self, mask: np.ndarray) -> "Packed":
        """Filter the values by a boolean mask, preserving all rows."""
        return Packed(
            self.values[mask], lengths_to_offsets(row_sums(mask, self.offsets))
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first position and wherever any key changes."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all rows into consecutive slices, each of total size at most ``limit`` plus its last row."""
    starts = np.flatnonzero(run_starts(lengths_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each input bit affects all output bits."""
    values = values ^ (values >> np.uint64(30))
    for multiplier, shift in zip(_HASH_MIX_CONSTANTS, (27, 31)):
        values *= np.uint64(multiplier)
        values ^= values >> np.uint64(shift)
    return values


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window in O(log ``window_size``) passes."""
    if window_size == 1:
        return values.astype(np.uint64)
    half_size = window_size // 2
    half_hashes = rolling_hashes(values, half_size)
    hashes = half_hashes[:-half_size] * np.uint64(pow(_HASH_BASE, half_size, 1 << 64))
    hashes += half_hashes[half_size:]
    return (
        hashes[:-1] * np.uint64(_HASH_BASE) + values[window_size - 1 :]
        if window_size % 2
        else hashes
    )


def rolling_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
