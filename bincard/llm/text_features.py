"""Language-agnostic surface features that distinguish prose from low-quality text."""

import string

import numpy as np

from bincard.llm.arrays import (
    Packed,
    mixed,
    offsets_to_row_indices,
    rolling_hashes,
    row_sums,
    run_starts,
)
from bincard.llm.words import NON_WHITESPACE_PATTERN, Words

# The fraction of a text's bytes in each of these classes is a feature.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "brackets": "()[]{}<>\"'",
    "symbols": "#$%&*+-/=@\\^_`|~",
}
WORD_FEATURES = (
    "size",
    "word_length",
    "short_words",
    "long_words",
    "stutters",
    "repeated_words",
    "repeated_pairs",
    "repeated_phrases",
)
FEATURES = (*BYTE_CLASSES, *WORD_FEATURES)

# Smoothing terms added to the denominators, so that one unusual character does not dominate a very short text.
_PRIOR_BYTES, _PRIOR_WORDS = 60, 10


def compute_features(texts: Packed) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text, using all of its bytes. An empty text yields all zeros."""
    byte_to_class = np.full(256, len(BYTE_CLASSES), np.uint8)
    for class_id, chars in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(chars.encode())] = class_id
    shape = len(texts.lengths), len(BYTE_CLASSES) + 1
    flat_indices = offsets_to_row_indices(texts.offsets) * shape[
        1
    ] + byte_to_class.take(texts.values)
    class_counts = np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(
        shape
    )[:, :-1]

    words = Words.of(texts, NON_WHITESPACE_PATTERN)
    lengths = words.letters.lengths
    hashes = words.hashes()
    rows = offsets_to_row_indices(words.offsets)
    word_masks = [lengths <= 3, lengths >= 12, ~run_starts(rows, hashes)]
    counts = [row_sums(mask, words.offsets) for mask in word_masks]
    counts += [
        _count_repeated_ngrams(hashes, rows, width, shape[0]) for width in (1, 2, 5)
    ]
    return np.column_stack(
        [
            class_counts / (texts.lengths + _PRIOR_BYTES)[:, None],
            np.log1p(words.counts) / 20,
            np.log1p(row_sums(lengths, words.offsets) / np.maximum(words.counts, 1))
            / 5,
            np.column_stack(counts) / (words.counts + _PRIOR_WORDS)[:, None],
        ]
    ).astype(np.float32)


def _count_repeated_ngrams(
    hashes: np.ndarray, rows: np.ndarray, width: int, n_rows: int
) -> np.ndarray:
    """Count the ``width``-word n-grams in each text that duplicate an earlier one, comparing 40-bit hashes."""
    ngram_hashes = mixed(rolling_hashes(hashes, width)) >> np.uint64(24)
    start_rows = rows[: len(ngram_hashes)]
    keys = np.sort(
        (start_rows << 40 | ngram_hashes.view(np.int64))[
            start_rows == rows[width - 1 :]
        ]
    )
    return np.bincount(keys[~run_starts(keys)] >> 40, minlength=n_rows)
