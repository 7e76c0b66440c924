"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

The rank file is read on the driver and its vocabulary is broadcast. No shuffle is required.
"""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from bincard.llm.arrays import Packed
from bincard.llm.documents import map_batches

# The GPT-2 pre-tokenization pattern. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Longer texts are passed to tiktoken in segments of about this many characters.
SEGMENT_CHARS = 16_384

# No match or lookahead crosses from non-whitespace into whitespace, so splitting there leaves tokens unchanged.
_SEGMENT_BOUNDARY_PATTERN = r"(?<=[^\s\x1C-\x1F])[ \t\r\n]"
_NO_SPLIT_PATTERN = r"(?s).+"


def read_ranks(path: str) -> dict[bytes, int]:
    """Parse a rank file. Each line holds a Base64-encoded token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_encoding(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode(
    docs: DataFrame, rank_file: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Tokenize every row, including duplicates, into ``(doc_id, ids)``. Null or empty text yields no ids.

    There are no special tokens: ``<|endoftext|>`` is encoded as ordinary text. Invalid UTF-8 is
    replaced with U+FFFD. Segmenting a long text gives the same ids as encoding it in one call.
    """
    ranks = read_ranks(rank_file)
    encodings_bc = docs.sparkSession.sparkContext.broadcast(
        (build_encoding(ranks), build_encoding(ranks, _NO_SPLIT_PATTERN))
    )

    def encode_batch(batch: pa.RecordBatch) -> Sequence:
        texts = (
            str(text, "utf-8", "replace")
            for text in Packed.of_bytes(batch["text"]).rows()
        )
        ids = [
            np.concatenate(
                list(_encode_segments(text, *encodings_bc.value, segment_chars))
            )
            for text in texts
        ]
        return batch["doc_id"], Packed.of_rows(ids).to_lists()

    return map_batches(
        docs.select("doc_id", "text"), encode_batch, "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Return ``(doc_id, ids, decoded)`` for every row, where ``decoded`` holds the raw bytes of its ``ids``.

    The bytes may not be valid UTF-8, since ids can end mid-character. Empty ``ids`` yield empty bytes.
    The result is null if ``ids`` is null, contains a null, or contains an id missing from the rank file.
    """
    encoding_bc = encoded.sparkSession.sparkContext.broadcast(
        build_encoding(read_ranks(rank_file))
    )

    def decode_ids(ids: pa.ListScalar) -> bytes | None:
        if not ids.is_valid or ids.values.null_count:
            return None
        try:
            return encoding_bc.value.decode_bytes(
                ids.values.to_numpy().view(np.uint32).tolist()
            )
        except KeyError:
            return None

    def decode_batch(batch: pa.RecordBatch) -> Sequence:
        return *batch.columns, [decode_ids(ids) for ids in batch["ids"]]

    df = encoded.selectExpr("doc_id", "cast(ids AS array<int>) AS ids")
    return map_batches(
        df, decode_batch, "doc_id long, ids array<int>, decoded binary", column="ids"
    )


def _encode_segments(
    text: str,
    encoding: tiktoken.Encoding,
    no_split_encoding: tiktoken.Encoding,
    segment_chars: int,
) -> Iterator[np.ndarray]:
    for segment in _split_segments(text, segment_chars):
        if len(segment) <= 2 * segment_chars:
            yield encoding.encode_to_numpy(segment, disallowed_special=())
        else:
            # No safe boundary was found, and a very long match would overflow the stack in tiktoken's regex engine.
            for piece in regex.findall(SPLIT_PATTERN, segment):
                yield no_split_encoding.encode_to_numpy(piece, disallowed_special=())


def _split_segments(text: str, segment_chars: int) -> Iterator[str]:
    start = 0
    while len(text) - start > segment_chars and (
        boundary := regex.search(
            _SEGMENT_BOUNDARY_PATTERN, text, pos=start + segment_chars
        )
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
