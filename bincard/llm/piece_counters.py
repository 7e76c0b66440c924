"""Two-stage token counting: split texts into pre-tokens, then count the subword pieces in each pre-token."""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bincard.llm.arrays import Packed, lengths_to_offsets
from bincard.llm.pretokens import PreTokenizer, compile_alternation, splits_like_gpt2
from bincard.llm.vocabulary import Splitter

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onwards, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + i
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
# Sentinel for any added token. This byte never occurs in valid UTF-8.
_ADDED_TOKEN_MARKER = b"\xff"
# A sentencepiece ``normalizer_spec`` in protobuf form, with an empty ``precompiled_charsmap`` and both
# ``add_dummy_prefix`` and ``remove_extra_whitespaces`` false. Appended to a model, it overrides those fields.
_NO_NORMALIZING = bytes.fromhex("1a06 1200 1800 2000")


class PieceCounter(NamedTuple):
    split: Splitter
    pieces: Callable[[bytes], int]


def read_counter(path: str) -> PieceCounter:
    """Load a ``PieceCounter`` from a sentencepiece ``.model`` file or a Hugging Face tokenizers file.

    Raises ``ValueError`` if a pre-token's pieces would depend on the surrounding text.
    """
    if path.endswith(".model"):
        return _sentencepiece_counter(path)
    tokenizer = Tokenizer.from_file(path)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.pre_tokenizer is None
        or '"prepend_scheme":"first"' in tokenizer.to_str()
        or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        raise ValueError(f"{path} does not cut texts into independent pre-tokens")
    return (
        _byte_level_counter(tokenizer)
        if splits_like_gpt2(tokenizer)
        else _general_counter(tokenizer)
    )


def _byte_level_counter(tokenizer: Tokenizer) -> PieceCounter:
    model = tokenizer.model
    added_tokens = {
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    }

    def count_pieces(term: bytes) -> int:
        return (
            1
            if term in added_tokens
            else len(
                model.tokenize(term.decode("latin-1").translate(_BYTE_TO_CODE_POINT))
            )
        )

    return PieceCounter(PreTokenizer(tokenizer), count_pieces)


def _general_counter(tokenizer: Tokenizer) -> PieceCounter:
    """Build a counter that uses the tokenizer's own normalizer and pre-tokenizer.

    Added tokens are matched before or after normalization, depending on their ``normalized`` flag.
    """
    model = tokenizer.model
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer

    def normalize(text: str) -> str:
        return text if normalizer is None else normalizer.normalize_str(text)

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    raw_pattern = compile_alternation(
        token.content for token in added_tokens if not token.normalized
    )
    normalized_pattern = compile_alternation(
        normalize(token.content) for token in added_tokens if token.normalized
    )

    def pre_tokenize(text: str) -> Iterator[bytes]:
        parts = (
            part
            for raw_part in raw_pattern.split(text)
            for part in normalized_pattern.split(normalize(raw_part))
        )
        for i, part in enumerate(parts):
            if i:
                yield _ADDED_TOKEN_MARKER
            if part:
                yield from (
                    term.encode() for term, _ in pre_tokenizer.pre_tokenize_str(part)
                )

    def count_pieces(term: bytes) -> int:
        return 1 if term == _ADDED_TOKEN_MARKER else len(model.tokenize(term.decode()))

    return PieceCounter(_make_batch_splitter(pre_tokenize), count_pieces)


def _sentencepiece_counter(path: str) -> PieceCounter:
    """Build a counter whose pre-tokens are normalized words with their leading spaces, encoded as U+2581."""
    processor = SentencePieceProcessor(model_file=path)
    if any(
        re.search("[^▁]▁", processor.id_to_piece(piece_id))
        for piece_id in range(len(processor))
    ):
        raise ValueError(f"{path} does not cut texts into independent pre-tokens")
    no_norm_processor = SentencePieceProcessor(
        model_proto=processor.serialized_model_proto() + _NO_NORMALIZING
    )

    def pre_tokenize(text: str) -> Iterator[bytes]:
        return map(str.encode, re.findall("▁+[^▁]*|[^▁]+", processor.normalize(text)))

    return PieceCounter(
        _make_batch_splitter(pre_tokenize),
        lambda term: len(no_norm_processor.encode(term.decode())),
    )


def _make_batch_splitter(pre_tokenize: Callable[[str], Iterable[bytes]]) -> Splitter:
    def split(texts: Packed) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        terms = [
            pa.array(pre_tokenize(str(text, "utf-8")), pa.large_binary())
            for text in texts.rows()
        ]
        return pa.concat_arrays(terms), lengths_to_offsets(list(map(len, terms)))

    return split
