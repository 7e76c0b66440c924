"""Test the prefix-tree Jaccard join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bincard.llm import jaccard_join
from bincard.llm.arrays import Packed
from bincard.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from bincard.llm.prefix_tree import PrefixTree
from tests.llm.support import (
    documents,
    collect_retained_rows,
    ascii_lower,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support import collect_sorted_rows, sort_rows


def shingles(text: str | None, width: int) -> frozenset:
    words = split_on_whitespace(ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def meets_jaccard_threshold(left: frozenset, right: frozenset, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def expected_components(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if components[i] is not components[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], percent
        ):
            for index in (merged := components[i] | components[j]):
                components[index] = merged
    return sort_rows(
        (
            doc_id,
            len(doc_shingles),
            min({rows[index][0] for index in component} - {None}, default=None),
        )
        for (doc_id, _), doc_shingles, component in zip(rows, shingle_sets, components)
    )


def make_near_duplicates() -> list[tuple]:
    """Generate clusters of randomly edited documents, so that many pairs are near the similarity threshold."""
    rng, texts = random.Random(1), []
    for cluster_id in range(8):
        variants = [generate_text(100 + cluster_id, rng.choice([12, 40, 90])).split()]
        for _ in range(rng.choice([2, 8, 45])):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(3)):
                position = rng.randrange(len(words))
                words[position : position + rng.randrange(2)] = rng.choice(
                    [[], ["new"], [f"w{rng.random()}"]]
                )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.integers(1, 100),
)
def test_prefix_tree_finds_each_similar_pair_once(sets, percent):
    tree = PrefixTree(Packed.of_rows([np.array(sorted(elements)) for elements in sets]))
    actual_pairs = [
        (min(set_id, neighbor_id), max(set_id, neighbor_id), overlap)
        for set_id, neighbor_ids, overlaps in tree.links(percent)
        for neighbor_id, overlap in zip(neighbor_ids, overlaps)
    ]
    all_pairs = combinations(enumerate(sets), 2)
    assert sorted(actual_pairs) == [
        (i, j, len(a & b))
        for (i, a), (j, b) in all_pairs
        if meets_jaccard_threshold(a, b, percent)
    ]


@pytest.mark.parametrize(("width", "percent", "chunk_sets"), [(4, 85, 500), (2, 90, 4)])
def test_components_match_brute_force_regardless_of_chunk_size(
    spark, width, percent, chunk_sets
):
    threshold_rows = [
        (800 + size, " ".join(f"t{i}" for i in range(size + 3)))
        for size in (14, 17, 20)
    ]
    short_rows = [
        (901, "Two words"),
        (902, "two\tWORDS "),
        (903, "two words more"),
        (None, "one"),
    ]
    rows = (
        make_near_duplicates()
        + threshold_rows
        + short_rows
        + make_edge_case_rows(8_000)
    )
    result_df = near_duplicate_groups(
        documents(spark, rows), width, percent, chunk_sets
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == expected_components(rows, width, percent)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_near_duplicates()
    first_doc_ids = {shingles(text, 3): doc_id for doc_id, text in reversed(rows)}
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, [*rows, (900, None)]), 3, 80, chunk_sets=6
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (
            *sorted((first_doc_ids[left], first_doc_ids[right])),
            len(left & right),
            len(left | right),
        )
        for left, right in combinations(first_doc_ids, 2)
        if meets_jaccard_threshold(left, right, 80)
    )
    assert collect_sorted_rows(membership_df) == [
        (doc_id, first_doc_ids[shingles(text, 3)]) for doc_id, text in rows
    ] + [(900, None)]


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    def assert_no_cross_comparisons(members, original_fn=jaccard_join._crossed):
        assert members.isEmpty()
        return original_fn(members)

    monkeypatch.setattr(jaccard_join, "_crossed", assert_no_cross_comparisons)
    rows = [(doc_id, f"{generate_text(5, 100)} copy{doc_id}") for doc_id in range(600)]
    result_df = near_duplicate_groups(documents(spark, rows), chunk_sets=30)
    assert collect_sorted_rows(result_df, "component_id", "leads") == [
        (0, False)
    ] * 599 + [(0, True)]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    duplicate_rows = [
        (3, generate_text(3, 80)),
        (4, generate_text(3, 79)),
        (None, generate_text(3, 80)),
    ]
    retained_rows = collect_retained_rows(
        drop_near_duplicates(documents(spark, duplicate_rows + make_edge_case_rows()))
    )
    assert sort_rows(retained_rows) == sort_rows(
        [duplicate_rows[0], *set(make_edge_case_rows()), (None, None)]
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert collect_retained_rows(drop_near_duplicates(documents(spark, []))) == []
