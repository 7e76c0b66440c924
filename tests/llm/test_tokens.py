"""Tests for token counts and byte-level BPE against reference tokenizers run on each full text."""

from functools import partial
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer

from bincard.llm import byte_bpe
from bincard.llm.arrays import Packed
from bincard.llm.piece_counters import read_counter
from bincard.llm.pretokens import PreTokenizer
from bincard.llm.reports import tokenizer_path
from bincard.llm.token_counts import count_tokens
from tests.llm.support import RANKS, TOKENIZER, documents, make_edge_case_rows
from tests.support import create_dataframe, collect_sorted_rows, sort_rows

REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER)
ENCODING = byte_bpe.build_encoding(byte_bpe.read_ranks(RANKS))
TEXT_FRAGMENTS = [
    *"   ''\n\t\r\x1c\x85\u00a0\u3000stmdeS1²!é漢😀\u0301",
    "re",
    "ve",
    "ll",
    "l",
]
EDGE_CASE_ROWS = [
    (1, "a  <|endoftext|>'s  b<|endoftext|><|endoftext|> <|endof"),
    (2, "text|> we'll ''re 'd I'M 12x  \n\n y \t"),
    (
        3,
        "ab" * 300
        + " " * 200
        + "\n" * 90
        + "漢" * 150
        + "=-" * 100
        + "'s,it's,3.5;" * 20,
    ),
]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)
        | st.text(max_size=8),
        min_size=1,
    )
)
def test_pretokens_match_reference_tokenizer(texts):
    pretokens, offsets = PreTokenizer(REFERENCE_TOKENIZER)(
        Packed.of_bytes(pa.array(texts))
    )
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        expected = [
            text[slice(*span)].encode()
            for _, span in REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert pretokens[start:end].to_pylist() == expected


@pytest.mark.parametrize("max_common", [0, 300, 400_000])
def test_counts_match_reference_regardless_of_broadcast_size(spark, max_common):
    rows = EDGE_CASE_ROWS + make_edge_case_rows()
    counts_df = count_tokens(documents(spark, rows), TOKENIZER, max_common)
    assert collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        (
            doc_id,
            len((text or "").encode()),
            len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    )


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "piece_bpe_32k.model"])
def other_tokenizer(request):
    """Return the tokenizer's path, its piece counter and the library's full-text encode function."""
    path = tokenizer_path(request.param)
    if path.endswith(".model"):
        return path, read_counter(path), SentencePieceProcessor(model_file=path).encode
    return (
        path,
        read_counter(path),
        partial(Tokenizer.from_file(path).encode, add_special_tokens=False),
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*TEXT_FRAGMENTS, "▁", "<s>", "<|endoftext|>", "<|StartOfText|>"]
        )
    ).map("".join)
    | st.text()
)
def test_pretoken_piece_counts_sum_to_full_text_token_count(other_tokenizer, text):
    _, counter, encode = other_tokenizer
    pretokens, _ = counter.split(Packed.of_bytes(pa.array([text])))
    assert sum(map(counter.pieces, pretokens.to_pylist())) == len(encode(text))


def test_counts_match_reference_for_normalizing_tokenizers(spark, other_tokenizer):
    (path, _, encode), rows = other_tokenizer, EDGE_CASE_ROWS + make_edge_case_rows(
        5_000
    )
    expected = sort_rows((doc_id, len(encode(text or ""))) for doc_id, text in rows)
    assert (
        collect_sorted_rows(
            count_tokens(documents(spark, rows), path, 300), "doc_id", "n_tokens"
        )
        == expected
    )


def test_rejects_tokenizer_with_whitespace_stripping_tokens(spark, tmp_path):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.add_tokens([AddedToken("<mask>", lstrip=True)])
    tokenizer.save(f"{tmp_path}/stripping.json")
    with pytest.raises(ValueError, match="independent pre-tokens"):
        count_tokens(documents(spark, []), f"{tmp_path}/stripping.json")


@pytest.mark.parametrize("segment_chars", [3, 40, byte_bpe.SEGMENT_CHARS])
def test_segmented_encoding_preserves_token_ids_and_round_trips(spark, segment_chars):
    rows = EDGE_CASE_ROWS + make_edge_case_rows(10_000)
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(documents(spark, rows), RANKS, segment_chars), RANKS
    )
    assert collect_sorted_rows(decoded_df) == sort_rows(
        (doc_id, ENCODING.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_very_long_whitespace_run_round_trips(spark):
    text = " " * 1_100_000 + "end"
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(documents(spark, [(1, text)]), RANKS), RANKS
    )
    assert collect_sorted_rows(decoded_df, "decoded") == [(text.encode(),)]


def test_decode_preserves_partial_utf8_and_returns_null_for_unknown_ids(spark):
    lead_byte_id = ENCODING.encode_single_token(b"\xc3")
    rows = [
        (1, [lead_byte_id]),
        (2, []),
        (3, None),
        (4, [lead_byte_id, None]),
        (5, [10**6]),
        (6, [-1]),
    ]
    decoded_df = byte_bpe.decode(
        create_dataframe(spark, "doc_id long, ids array<int>", rows), RANKS
    )
    assert dict(collect_sorted_rows(decoded_df, "doc_id", "decoded")) == {
        1: b"\xc3",
        2: b"",
        3: None,
        4: None,
        5: None,
        6: None,
    }


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Deliberately corrupted text.
    docs = spark.sql("SELECT 1L AS doc_id, cast(X'61FF62' AS string) AS text")
    assert collect_sorted_rows(byte_bpe.encode(docs, RANKS), "ids") == [
        (ENCODING.encode_ordinary("a\ufffdb"),)
    ]
    assert collect_sorted_rows(
        count_tokens(docs, TOKENIZER), "n_bytes", "n_tokens"
    ) == [(3, len(REFERENCE_TOKENIZER.encode("a\ufffdb")))]


def test_empty_tables(spark):
    assert collect_sorted_rows(count_tokens(documents(spark, []), TOKENIZER)) == []
    assert collect_sorted_rows(
        count_tokens(documents(spark, [(1, None)]), TOKENIZER)
    ) == [(1, 0, 0, 0)]
    assert (
        collect_sorted_rows(
            byte_bpe.decode(byte_bpe.encode(documents(spark, []), RANKS), RANKS)
        )
        == []
    )
