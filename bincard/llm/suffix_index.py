"""Size-tiered suffix arrays (the logarithmic method of Bentley and Saxe, 1980).

A suffix array cannot be extended cheaply, but two can be merged in one pass. Each new batch of
suffixes therefore gets its own array, and arrays in the same size tier are merged, like carries in a
binary counter. There are only O(log n) levels to search, and each suffix is moved O(log n) times.
"""

import numpy as np

from bincard.llm.arrays import run_starts


class SuffixIndex:
    """Index of suffixes of ``data``, sorted by their first ``depth`` bytes, which is all that matching requires."""

    def __init__(self, data: np.ndarray, depth: int):
        self._heads = np.ndarray(
            max(len(data) - depth + 1, 0), f"S{depth}", data, strides=1
        )
        self.levels: list[np.ndarray] = []

    def add(self, starts: np.ndarray) -> np.ndarray:
        """Index a batch of suffixes and return a mask of those sharing a ``depth``-byte prefix with an earlier one.

        Matching suffixes are not stored, since the earlier one already represents them.
        """
        order = np.argsort(self._heads[starts], kind="stable")
        suffix_array = starts[order]
        prefixes = self._heads[suffix_array]
        matched = ~run_starts(prefixes)
        for level in self.levels:
            level_prefixes = self._heads[level]
            matched |= (
                level_prefixes.take(
                    np.searchsorted(level_prefixes, prefixes), mode="clip"
                )
                == prefixes
            )
        self._store(suffix_array[~matched])

        matched_in_input_order = np.empty_like(matched)
        matched_in_input_order[order] = matched
        return matched_in_input_order

    def _store(self, suffix_array: np.ndarray) -> None:
        while (
            self.levels
            and len(self.levels[-1]).bit_length() <= len(suffix_array).bit_length()
        ):
            level = self.levels.pop()
            suffix_array = np.insert(
                level,
                np.searchsorted(self._heads[level], self._heads[suffix_array]),
                suffix_array,
            )
        if len(suffix_array):
            self.levels.append(suffix_array)
