"""Jaccard similarity self-join over a bounded number of ordered sets, using a prefix tree.

Sets with a common prefix share a path, so a probe's overlap with that path is computed once for all
of them. The most frequent shingles come first, which lengthens the shared paths. A subtree is pruned
as soon as the current overlap plus the maximum remaining overlap cannot reach the threshold.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from bincard.llm.arrays import Packed, offsets_to_row_indices

# Probes traverse the tree in batches, sized to keep the shingle membership matrix within this many cells.
_MAX_CELLS = 1 << 24


class Links(NamedTuple):
    """One set, the sets that match it, and the size of each intersection."""

    member: int
    partners: np.ndarray
    overlaps: np.ndarray


class _Node(NamedTuple):
    """A range of sets, starting at ``first``, that share a prefix of ``depth`` shingles.

    ``edge`` is the part of that prefix that follows the parent's.
    """

    first: int
    edge: np.ndarray
    depth: int
    shortest: int
    longest: int
    children: list["_Node"]


class PrefixTree:
    def __init__(self, sets: Packed):
        """Each row of ``sets`` must be non-empty and sorted ascending, with the most frequent shingles last."""
        shingles, ranks = np.unique(-sets.values, return_inverse=True)
        paths = [row[::-1] for row in Packed(ranks, sets.offsets).rows()]
        self._n_shingles = len(shingles)
        self._order = np.array(
            sorted(
                range(len(paths)), key=lambda row: paths[row].astype(">u4").tobytes()
            )
        )
        self._paths = [paths[row] for row in self._order]
        self._sizes = sets.lengths[self._order]
        self._root = self._grow()

    def links(self, threshold_pct: int) -> Iterator[Links]:
        """Yield each pair of rows with a Jaccard similarity of at least ``threshold_pct`` percent, exactly once."""
        batch_size = max(_MAX_CELLS // self._n_shingles, 1)
        for start in range(1, len(self._paths), batch_size):
            yield from self._walk(
                start,
                Packed.of_rows(self._paths[start : start + batch_size]),
                threshold_pct,
            )

    def _grow(self) -> _Node:
        prefix_lengths = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)], np.int64
        )
        roots: list[_Node] = []
        stack = [(roots, 0, len(self._paths), 0)]
        while stack:
            siblings, start, end, parent_depth = stack.pop()
            sizes = self._sizes[start:end]
            node_prefix_lengths = prefix_lengths[start : end - 1]
            depth = node_prefix_lengths.min(initial=sizes[0])
            node = _Node(
                start,
                self._paths[start][parent_depth:depth],
                depth,
                sizes.min(),
                sizes.max(),
                [],
            )
            siblings.append(node)
            if len(node_prefix_lengths):
                split_points = (
                    start + 1 + np.flatnonzero(node_prefix_lengths == depth)
                ).tolist()
                stack += [
                    (node.children, *child_range, depth)
                    for child_range in pairwise([start, *split_points, end])
                ]
        return roots[0]

    def _walk(self, start: int, probes: Packed, threshold_pct: int) -> Iterator[Links]:
        """Probe the tree with the batch of sets beginning at ``start``. Each is compared only with earlier sets."""
        sizes = probes.lengths
        probe_indices = offsets_to_row_indices(probes.offsets)
        membership = np.zeros((self._n_shingles, len(sizes)), bool)
        membership[probes.values, probe_indices] = True
        sorted_keys = probe_indices * self._n_shingles + probes.values

        stack = [(self._root, np.arange(len(sizes)), np.zeros(len(sizes), np.int64))]
        while stack:
            node, active, overlaps = stack.pop()
            overlaps = (
                overlaps + membership[node.edge].sum(axis=0, dtype=np.int32)[active]
            )
            next_rank = self._paths[node.first][node.depth - 1] + 1 if node.depth else 0
            remaining = probes.offsets[active + 1] - np.searchsorted(
                sorted_keys, active * self._n_shingles + next_rank
            )
            # Upper bound: every remaining shingle on the shorter side matches. At a leaf none remain, so it is exact.
            max_gain = np.minimum(remaining, node.longest - node.depth)
            union_sizes = (
                sizes[active]
                + np.maximum(node.shortest, node.depth + max_gain)
                - overlaps
                - max_gain
            )
            is_candidate = (
                100 * (overlaps + max_gain) >= threshold_pct * union_sizes
            ) & (start + active > node.first)
            active, overlaps = active[is_candidate], overlaps[is_candidate]
            if len(active) and node.children:
                stack += [(child, active, overlaps) for child in node.children]
            elif len(active):
                yield Links(
                    self._order[node.first], self._order[start + active], overlaps
                )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    mismatches = left[: len(right)] != right[: len(left)]
    return int(mismatches.argmax()) if mismatches.any() else len(mismatches)
