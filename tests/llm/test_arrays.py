"""Test the array helpers against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bincard.llm.arrays import Packed, slice_by_size, rolling_hashes, rolling_minima
from bincard.llm.spans import Spans, remove_spans
from bincard.llm.words import ALPHANUMERIC_PATTERN, NON_WHITESPACE_PATTERN, Words
from tests.llm.support import ascii_lower, plain_words, split_on_whitespace


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAZ0_ \n\x00É😀", max_size=50), min_size=1))
def test_words_respect_document_boundaries_and_hashes_match_only_for_equal_words(texts):
    packed = Packed.of_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    for pattern, tokenize in (
        (NON_WHITESPACE_PATTERN, lambda text: split_on_whitespace(ascii_lower(text))),
        (ALPHANUMERIC_PATTERN, plain_words),
    ):
        words = Words.of(packed, pattern)
        decoded_words = [
            word.decode() for word in words.letters.to_binary().to_pylist()
        ]
        assert decoded_words == [word for text in texts for word in tokenize(text)]
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
        assert (
            len(set(zip(decoded_words, words.hashes())))
            == len(set(decoded_words))
            == len(set(words.hashes()))
        )


def test_long_words_differing_by_one_byte_have_distinct_hashes():
    texts = [
        "a" * length + suffix for length in range(1, 80) for suffix in ("", "b", "\x00")
    ]
    assert len(
        set(Words.of(Packed.of_bytes(pa.array(texts)), NON_WHITESPACE_PATTERN).hashes())
    ) == len(texts)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 13))
def test_rolling_hashes_and_minima_depend_only_on_window_contents(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = rolling_hashes(np.array(values, np.uint8), width)
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))
    assert rolling_minima(np.array(values), width).tolist() == list(map(min, windows))


def test_slice_by_size_covers_all_rows_and_splits_after_oversized_row():
    assert list(slice_by_size(np.array([4, 4, 0, 100, 3, 0]), 10)) == [
        slice(0, 4),
        slice(4, 5),
        slice(5, 6),
    ]


def test_remove_spans_respects_utf8_boundaries_and_updates_n_chars():
    docs = pa.record_batch(
        {"text": ["aé😀b", None, "gone", "same"], "n_chars": [4, 7, 4, None]}
    )
    texts = Packed.of_bytes(docs["text"])
    spans = Spans.merging(np.array([2, 8]), np.array([4, 12]), texts.offsets)
    assert remove_spans(docs, texts, spans).to_pydict() == {
        "text": ["ab", None, "same"],
        "n_chars": [2, 7, None],
    }
