"""Words of texts, as column expressions and as arrays. Only A to Z are lower-cased, in any locale."""

import re
import string
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ifnull,
    lit,
    regexp_extract_all,
    size,
    translate,
)

from bincard.llm.arrays import Packed, mixed, lengths_to_offsets

# A word is a run of anything but ASCII white space ...
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
# ... or a run of digits, small letters and characters beyond ASCII.
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Words of up to this many bytes are hashed together, eight bytes a step; longer ones one by one.
_SHORT_WORD = 32


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column | str, pattern: str) -> Column:
    """The array of a text's words as they are written; null has none."""
    return regexp_extract_all(ifnull(text, lit("")), lit(pattern), 0)


def word_ngrams(words: Column, width: int) -> Column:
    """For each word a struct of it and the next ones, in fields ``"0"``, ``"1"``, ...; null past the end."""
    return arrays_zip(
        *(F.slice(words, shift + 1, size(words)) for shift in range(width))
    )


class Words(NamedTuple):
    """The lower-cased words of a batch of texts. Text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    letters: Packed
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Packed, pattern: str) -> "Words":
        """``letters`` has a row for each word; ``starts`` and ``ends`` are its place in ``texts.values``."""
        data = texts.values.tobytes().lower()
        belongs = re.compile(pattern).fullmatch
        inside = np.frombuffer(
            data.translate(bytes(bool(belongs(chr(byte))) for byte in range(256))), bool
        )
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = inside[:-1] & inside[1:]
        joined[texts.offsets] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        letters = Packed(
            np.frombuffer(data, np.uint8)[inside], lengths_to_offsets(ends - starts)
        )
        return cls(letters, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        data = self.letters.values
        starts = self.letters.offsets[:-1]
        lengths = self.letters.lengths
        eights = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
        hashes = mixed(lengths.astype(np.uint64))
        longer = slice(None)
        for done in range(0, _SHORT_WORD, 8):
            spare_bits = (8 * np.maximum(done + 8 - lengths[longer], 0)).astype(
                np.uint64
            )
            hashes[longer] = mixed(
                hashes[longer] ^ (eights[starts[longer] + done] << spare_bits)
            )
            longer = np.flatnonzero(lengths > done + 8)
        for word in longer.tolist():
            hashes[word] = xxhash.xxh3_64_intdigest(
                data[starts[word] : starts[word] + lengths[word]]
            )
        return hashes
