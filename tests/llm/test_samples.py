"""Check corpus reports that cannot be expressed in SQL against brute-force implementations on the sample tables."""

import math
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from bincard.llm import reports
from bincard.llm.__main__ import main
from tests.llm.support import ascii_lower, split_on_whitespace
from tests.llm.test_quality import counts
from tests.llm.test_suffix_dedup import repeats
from tests.llm.test_tokens import ENCODING, REFERENCE_TOKENIZER
from tests.support import collect_sorted_rows, get_sample_data_dir


@pytest.fixture(scope="module")
def folder():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


def test_repeated_passages(spark, folder, texts):
    assert collect_sorted_rows(reports.repeated_passages(spark, folder)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in repeats(texts, 100)
    ]


def test_token_counts(spark, folder, texts):
    encoded = REFERENCE_TOKENIZER.encode_batch(
        [text for _, text in texts], add_special_tokens=False
    )
    assert collect_sorted_rows(reports.token_counts(spark, folder)) == [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for (doc_id, text), ids in zip(texts, encoded)
    ]


def test_token_round_trip(spark, folder, texts):
    assert collect_sorted_rows(reports.token_round_trip(spark, folder)) == [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts
        for ids in [ENCODING.encode_ordinary(text)]
    ]


def test_quality_verdicts(spark, folder, texts):
    verdicts_df = reports.quality_verdicts(spark, folder)
    assert [row[:7] for row in collect_sorted_rows(verdicts_df)] == [
        counts(*row) for row in texts
    ]
    labeled_df = verdicts_df.where("NOT base_failed").join(
        reports.read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_sorted_rows(labeled_df, "quality", "kept"))
    assert (
        confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    )


def test_text_likelihoods(spark, folder, texts):
    tokens_by_doc = {
        doc_id: [*split_on_whitespace(ascii_lower(text)), None]
        for doc_id, text in texts
    }
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in tokens_by_doc
    }
    train_counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not held_out[doc_id]
        for token in tokens
    )
    actual = reports.text_likelihoods(spark, folder).collect()
    n_train_tokens = train_counts.total()
    assert len(actual) == len(texts)
    for row in actual:
        tokens = tokens_by_doc[row.doc_id]
        baseline = sum(
            math.log10(
                (train_counts[token] + 1) / (n_train_tokens + len(train_counts) + 1)
            )
            for token in tokens
        )
        n_in_vocab = sum(token in train_counts for token in tokens)
        assert row[1:6] == (
            held_out[row.doc_id],
            len(tokens),
            n_in_vocab,
            n_train_tokens,
            pytest.approx(baseline, rel=1e-9),
        )
        assert -math.inf < row.score < 0


def test_cli_writes_report(spark, folder, tmp_path):
    main(["url_verdicts", folder, f"{tmp_path}/verdicts"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/verdicts")
    ) == collect_sorted_rows(reports.url_verdicts(spark, folder))
