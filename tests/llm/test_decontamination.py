"""Test benchmark decontamination against a brute-force n-gram search."""

import numpy as np
import pytest

from bincard.llm import decontamination
from bincard.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    documents,
    collect_retained_rows,
    make_edge_case_rows,
    plain_words,
    generate_text,
)
from tests.support import create_dataframe, collect_sorted_rows, sort_rows

QUESTION = (
    "Which of the twelve tall towers was built first, and by whom, in the old town?"
)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (3, "Blue moon"),
    (4, "la " * 14),
    (None, "no id"),
]
BENCHMARK_ITEMS += [(5, None), (6, "?!"), (7, generate_text(7, 30))]
ROWS = [
    (1, f"Intro. {QUESTION.upper()} Outro."),
    (2, "which of the twelve tall towers was built first"),
    (3, "and by whom in the old town; BLUE-moon, blue"),
    (4, "moon: no id"),
    (5, "la " * 30 + generate_text(7, 12)),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_dataframe(spark, "item_id long, text string", items)


def overlap(doc_id, text) -> tuple:
    words = plain_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = plain_words(item_text)
        width = min(len(item_words), 10)
        item_ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) if width else 0):
            if tuple(words[start : start + width]) in item_ngrams:
                matched_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize("max_bytes", [1 << 20, 200])
def test_contamination_matches_brute_force_with_one_or_many_shards(spark, max_bytes):
    rows = ROWS + ROWS[:1] + [(None, QUESTION)] + make_edge_case_rows()
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark), max_bytes=max_bytes
    )
    assert collect_sorted_rows(result_df.drop("spans")) == sort_rows(
        overlap(*row) for row in rows
    )


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "mixed", np.zeros_like)
    result_df = find_contamination(documents(spark, ROWS), benchmark(spark))
    assert collect_sorted_rows(result_df.drop("spans")) == [
        overlap(*row) for row in ROWS
    ]


def test_removes_only_contaminated_documents_or_spans(spark):
    docs = documents(spark, [*ROWS[:3], (6, "Blue moon"), *make_edge_case_rows()])
    clean_rows = [ROWS[1], *make_edge_case_rows()]
    assert sort_rows(
        collect_retained_rows(drop_contaminated(docs, benchmark(spark)))
    ) == sort_rows(clean_rows)
    decontaminated_rows = [
        (1, "Intro. ? Outro."),
        (3, "and by whom in the old town; , blue"),
    ]
    assert sort_rows(
        collect_retained_rows(remove_contaminated_spans(docs, benchmark(spark)))
    ) == sort_rows(clean_rows + decontaminated_rows)


def test_empty_tables(spark):
    assert (
        collect_sorted_rows(find_contamination(documents(spark, []), benchmark(spark)))
        == []
    )
    assert collect_sorted_rows(
        find_contamination(documents(spark, ROWS[:1]), benchmark(spark, []))
    ) == [(1, 18, 0, [], [])]
