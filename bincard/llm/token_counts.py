"""Count tokens per document without producing token ids.

No token crosses a pre-token boundary, and a corpus has far fewer distinct pre-tokens than
occurrences. The tokenizer therefore runs once per distinct pre-token, and a document's token count
is the sum of each pre-token's frequency times its number of subword pieces.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ifnull, lit, make_valid_utf8, octet_length

from bincard.llm.documents import map_batches
from bincard.llm.piece_counters import read_counter
from bincard.llm.vocabulary import MAX_COMMON_TERMS, count_terms, sum_over_terms
from bincard.scratch import materialized


@materialized
def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_common: int = MAX_COMMON_TERMS
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_pretokens, n_tokens)`` for every row, including duplicates and null ids.

    ``tokenizer_file`` is a tokenizers ``.json`` file or a sentencepiece ``.model`` file. ``n_tokens``
    matches that library's count for the whole text, without truncation, padding or added BOS/EOS tokens.
    A special token in the text counts as one token with tokenizers, and as plain text with sentencepiece.
    A null or empty text has zero bytes and tokens. Invalid UTF-8 is replaced with U+FFFD.
    """
    pretokenize, count_pieces = read_counter(tokenizer_file)
    text = ifnull("text", lit(""))
    texts = docs.select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        make_valid_utf8(text).alias("text"),
    )
    sums, _ = sum_over_terms(
        texts,
        pretokenize,
        _with_piece_counts(count_terms(texts, pretokenize), count_pieces),
        max_common,
    )
    return sums.selectExpr(
        "doc_id", "n_bytes", "n_terms AS n_pretokens", "bigint(total) AS n_tokens"
    )


@materialized
def _with_piece_counts(
    pretokens: DataFrame, pieces: Callable[[bytes], int]
) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> Sequence:
        return *batch.columns, list(
            map(pieces, batch["term"].to_numpy(zero_copy_only=False))
        )

    return map_batches(
        pretokens,
        process_batch,
        "term binary, occurrences long, value int",
        column="term",
    )
