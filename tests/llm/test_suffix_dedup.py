"""Tests for substring deduplication against a brute-force reference that tracks every byte window in a set."""

import random
import re

import numpy as np
import pytest

from bincard.llm.suffix_archive import SuffixArchive
from bincard.llm.suffix_dedup import remove_repeats, find_repeats
from bincard.llm.suffix_index import SuffixIndex
from tests.llm.support import (
    documents,
    collect_retained_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows, sort_rows


def repeats(rows: list[tuple], length: int) -> list[tuple]:
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        data = (row[1] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[row] = (
            row[0],
            len(data),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return sort_rows(results[row] for row in rows)


def test_index_detects_earlier_matches_and_compacts_levels():
    data = np.random.default_rng(1).choice(np.array([0, 1, 255], np.uint8), 6_000)
    index, seen = SuffixIndex(data, 8), set()
    for starts in np.array_split(np.arange(len(data) - 7), 100):
        for start, matched in zip(starts, index.add(starts)):
            assert matched == (data[start : start + 8].tobytes() in seen)
            seen.add(data[start : start + 8].tobytes())
        size_classes = [len(level).bit_length() for level in index.levels]
        assert size_classes == sorted(set(size_classes), reverse=True)
    assert sum(map(len, index.levels)) == len(seen)
    for level in index.levels:
        prefixes = [data[start : start + 8].tobytes() for start in level]
        assert prefixes == sorted(prefixes)


@pytest.mark.parametrize(
    ("length", "shard_size"), [(100, 8_192), (100, 16), (7, 64), (1, 8_192)]
)
def test_repeats_match_reference_regardless_of_shard_size(spark, length, shard_size):
    rng = random.Random(2)
    passage = generate_text(50, 120)
    texts = [
        generate_text(200 + n, 20)
        + passage[rng.randrange(300) :][: rng.randrange(80, 300)]
        for n in range(40)
    ]
    texts += [passage] * 25 + [
        passage[:60],
        passage[60:130],
        "0123456789" * 10,
        "0123456789" * 10,
    ]
    texts += [
        (generate_text(300 + period, 40)[:period] * 200)[: 100 + period + period % 3]
        for period in range(1, 70)
    ]
    rng.shuffle(texts)
    edge_case_rows = [
        row
        for row in make_edge_case_rows(12_000 if length > 7 else 50)
        if row != (9009, generate_text(2, 60))
    ]
    rows = [*reversed(list(enumerate(texts))), *edge_case_rows]
    assert collect_sorted_rows(
        find_repeats(documents(spark, rows), length, shard_size)
    ) == repeats(rows, length)


def test_removes_later_duplicates_and_preserves_clean_rows(spark):
    passage = "<" + generate_text(60, 40) + ">"
    clean_rows = [row for row in make_edge_case_rows() if row[0] != 9007]
    rows = [
        (1, f"first {passage}é"),
        (2, f"again:{passage}è!"),
        (3, passage),
        (None, f"{passage}last"),
    ]
    retained_rows = collect_retained_rows(
        remove_repeats(documents(spark, rows + clean_rows))
    )
    assert sort_rows(retained_rows) == sort_rows(
        [rows[0], (2, "again:!"), (None, "last"), *clean_rows]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_tables_and_texts_shorter_than_window(spark, rows):
    assert collect_sorted_rows(find_repeats(documents(spark, rows))) == repeats(
        rows, 100
    )


@pytest.mark.parametrize(("length", "shard_size"), [(100, 8_192), (30, 16)])
def test_incremental_dedup_with_archive_matches_full_run(
    spark, tmp_path, length, shard_size
):
    rng = random.Random(3)
    passage = generate_text(70, 150)
    texts = [
        generate_text(400 + n, 20)
        + passage[rng.randrange(500) :][: rng.randrange(80, 300)]
        for n in range(60)
    ]
    texts += [generate_text(71, 40)] * 6 + ["ab" * 70, "ba" * 51, "x" * 300, None, ""]
    rng.shuffle(texts)
    rows, actual = list(enumerate(texts)), []
    for start in range(0, len(rows), 22):
        archive = SuffixArchive(spark, str(tmp_path), length)
        batch = documents(spark, rows[start : start + 22])
        actual += collect_sorted_rows(find_repeats(batch, length, shard_size, archive))
        archive.add(batch, f"from {start}")
    assert actual == repeats(rows, length)


def test_archived_text_takes_precedence_regardless_of_doc_id(spark, tmp_path):
    archive = SuffixArchive(spark, str(tmp_path), 100)
    passage = f"<{generate_text(80, 40)}>"
    archive.add(documents(spark, [(7, passage), *make_edge_case_rows(500)]), "old")
    batch = documents(spark, [(-(1 << 63), f"new{passage}"), (7, passage), (8, None)])
    assert sort_rows(collect_retained_rows(remove_repeats(batch, archive=archive))) == [
        (-(1 << 63), "new"),
        (8, None),
    ]
    with pytest.raises(ValueError, match="100 bytes, not 50"):
        remove_repeats(batch, 50, archive=archive)
    with pytest.raises(ValueError, match="100 bytes, not 50"):
        SuffixArchive(spark, str(tmp_path), 50)


def test_archive_levels_merge_like_a_binary_counter(spark, tmp_path):
    archive = SuffixArchive(spark, str(tmp_path), 4)
    level_sizes = []
    for text in ["aaaa", "bbbb", "cccc", "cccc", "d", "eeee"]:
        archive.add(documents(spark, [(1, text), (2, text)]), batch=text)
        level_sizes.append([level.fragments for level in archive.levels])
    assert level_sizes == [[1], [2], [2, 1], [2, 1], [2, 1], [4]]
    assert collect_sorted_rows(archive.read(), "bytes") == [
        (b"aaaa",),
        (b"bbbb",),
        (b"cccc",),
        (b"eeee",),
    ]
    assert len(archive.unused_folders()) == 3
