"""Vectorized pre-tokenization of text batches for a byte-level BPE tokenizer.

The GPT-2 pattern splits where the character class changes, with exceptions for leading spaces and
English contractions. Applying those rules as array operations is several times faster than running
the regex. Character classes are derived from the tokenizer itself, so that both use the same
Unicode version.
"""

import re
from collections.abc import Iterable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from bincard.llm.arrays import Packed

# Suffixes that the GPT-2 pattern groups with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _NUMBER, _OTHER, _WHITE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}


def splits_like_gpt2(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer applies the GPT-2 pattern to the unmodified input text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
    return (
        is_byte_level
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
    )


def compile_alternation(strings: Iterable[str]) -> re.Pattern:
    """Compile a regex matching any of ``strings``, longest first. If there are none, it never matches."""
    return re.compile(
        "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) or "(?!)"
    )


class PreTokenizer:
    """A ``vocabulary.Splitter`` for tokenizers that satisfy :func:`splits_like_gpt2`.

    An added token, such as ``<|endoftext|>``, is kept as a single pre-token.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._added = compile_alternation(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._rules = tokenizer.pre_tokenizer
        self._kinds = np.zeros(0, np.uint8)

    def __call__(self, texts: Packed) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        batch_text = str(texts.values, "utf-8")
        code_points = np.frombuffer(batch_text.encode("utf-32-le"), "<u4")
        byte_offsets = np.append(
            np.flatnonzero(texts.values & 0xC0 != 0x80), len(texts.values)
        )

        # The pattern never looks across a hard boundary: the start or end of a text or added token.
        text_offsets = np.searchsorted(byte_offsets, texts.offsets).tolist()
        added_spans = [
            match.span()
            for text_span in pairwise(text_offsets)
            for match in self._added.finditer(batch_text, *text_span)
        ]
        hard_boundaries = np.zeros(len(code_points) + 1, bool)
        hard_boundaries[[*text_offsets, *chain.from_iterable(added_spans)]] = True

        boundaries = _find_boundaries(
            code_points, self._kinds_of(code_points), hard_boundaries
        )
        _fix_contraction_boundaries(boundaries, code_points, hard_boundaries)
        for start, end in added_spans:
            boundaries[start + 1 : end] = False
        token_offsets = byte_offsets[boundaries]
        return Packed(texts.values, token_offsets).to_binary(), np.searchsorted(
            token_offsets, texts.offsets
        )

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        self._kinds = np.pad(
            self._kinds,
            (0, max(int(code_points.max(initial=0)) + 1 - len(self._kinds), 0)),
        )
        char_classes = self._kinds.take(code_points)
        cache_misses = np.flatnonzero(char_classes == _UNSEEN)
        for code in np.unique(code_points[cache_misses]).tolist():
            splits = {
                char_class: self._rules.pre_tokenize_str(text + chr(code))
                for char_class, text in _CHAR_CLASS_EXAMPLES.items()
            }
            self._kinds[code] = next(
                (char_class for char_class in splits if len(splits[char_class]) == 1),
                _WHITE,
            )
        char_classes[cache_misses] = self._kinds[code_points[cache_misses]]
        return char_classes


def _find_boundaries(
    code_points: np.ndarray, char_classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask marking the start of each pre-token and the end of the batch, ignoring contractions."""
    is_whitespace = char_classes == _WHITE
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= (char_classes[:-1] != char_classes[1:]) & (
        code_points[:-1] != ord(" ")
    )
    # Split off the last whitespace character before text: a space prefixes that text; any other is its own pre-token.
    boundaries[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
    return boundaries


def _fix_contraction_boundaries(
    boundaries: np.ndarray, code_points: np.ndarray, hard_boundaries: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & boundaries[:-1])
    for suffix in CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~hard_boundaries[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        boundaries[starts + 1] = False
        boundaries[starts + 1 + len(suffix)] = True
