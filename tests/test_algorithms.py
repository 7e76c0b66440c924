"""Compare the distributed algorithms with brute-force implementations on random, skewed data."""

import math
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bincard.operators.allocation import reserve_in_order
from bincard.operators.graph import (
    connected_components,
    shortest_hops,
    strongly_connected_components,
)
from bincard.operators.overlap import overlap_links
from bincard.operators.running import lower_median, add_running_aggregates, weight_above
from bincard.operators.sampling import stratified_sample
from tests.support import (
    assert_results_equal,
    configured,
    create_dataframe,
    collect_sorted_rows,
)

EDGE_SCHEMA = "source string, target string"
# Edge template for a two-node cycle with an edge to the next cycle in the chain.
CYCLIC_LINKS = [("a", "b", 0), ("b", "a", 0), ("b", "a", 1)]


def find_connected_components(edges) -> set[frozenset]:
    components: dict[str, frozenset] = {}
    for source, target in edges:
        if target not in components.get(source, ()):
            merged = components.get(source, frozenset([source])) | components.get(
                target, frozenset([target])
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_match_window_functions(spark, inclusive):
    rng = random.Random(1)
    values = [None, *range(-5, 6)]
    df = create_dataframe(
        spark,
        "key string, time int, qty int",
        [
            (rng.choice(["hot"] * 4 + ["a", None]), time, rng.choice(values))
            for time in range(600)
        ],
    )
    running_window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    assert_results_equal(
        add_running_aggregates(
            df,
            ["key"],
            [expr("time DIV 7")],
            ["time"],
            inclusive,
            total=(F.sum, "qty"),
            peak=(F.max, "qty"),
        ),
        df.withColumns(
            {
                "total": F.sum("qty").over(running_window),
                "peak": F.max("qty").over(running_window),
            }
        ),
    )


def test_lower_median_is_exact(spark):
    rng = random.Random(2)
    samples = {
        f"k{size}": [
            rng.choice([0, 1, 2, 10**9, rng.randrange(10**6)]) for _ in range(size)
        ]
        for size in range(1, 30)
    }
    samples["crowded"] = [10**7 + rng.randrange(3000) for _ in range(2000)]
    histogram = [
        (key, value, count)
        for key, values in samples.items()
        for value, count in Counter(values).items()
    ]
    medians_df = lower_median(
        create_dataframe(spark, "key string, qty bigint, n int", histogram),
        ["key"],
        "qty",
        "n",
        "median",
    )
    assert collect_sorted_rows(medians_df) == sorted(
        (key, statistics.median_low(values)) for key, values in samples.items()
    )


def test_weight_above_is_equal_for_tied_rows(spark):
    ranked_df = weight_above(
        create_dataframe(spark, "picks int", [(5,), (3,), (3,), (1,)]), "picks", "picks"
    )
    assert collect_sorted_rows(ranked_df) == [
        (1, 11, 12),
        (3, 5, 12),
        (3, 5, 12),
        (5, 0, 12),
    ]


def test_shortest_hops_has_no_depth_limit(spark):
    rng = random.Random(3)
    edges = [(f"n{rng.randrange(40)}", f"n{rng.randrange(50)}") for _ in range(90)]
    edges += [("n0", "c0"), ("c23", "n0"), ("far", "n0"), ("x", "y")] + [
        (f"c{n}", f"c{n + 1}") for n in range(23)
    ]
    expected = {node: (None, None) for edge in edges for node in edge} | {
        "n0": (0, None)
    }
    for hops in range(len(expected)):
        for source, target in sorted(edges):
            if expected[source][0] == hops and expected[target][0] is None:
                expected[target] = (hops + 1, source)
    assert collect_sorted_rows(
        shortest_hops(create_dataframe(spark, EDGE_SCHEMA, edges), "n0")
    ) == sorted((node, *path_info) for node, path_info in expected.items())


def test_all_nodes_are_unreachable_from_isolated_origin(spark):
    assert collect_sorted_rows(
        shortest_hops(create_dataframe(spark, EDGE_SCHEMA, [("a", "b")]), "HQ")
    ) == [
        ("a", None, None),
        ("b", None, None),
    ]


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(4)
    edges = (
        [(f"c{n:04}", f"c{n + 1:04}") for n in range(600)]
        + [("hub", f"s{n}") for n in range(200)]
        + [("me", "me")]
    )
    edges += [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(170)]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_dataframe(spark, EDGE_SCHEMA, edges)
    ).collect():
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)


def test_strongly_connected_components_of_long_cycle_chained_cycles_and_random_edges(
    spark,
):
    rng = random.Random(7)
    edges = [(f"c{n}", f"c{(n + 1) % 150}") for n in range(150)] + [
        ("me", "me"),
        ("me", "c0"),
        ("c9", "r1"),
    ]
    edges += [
        (f"{source}{n}", f"{target}{n + offset}")
        for n in range(6)
        for source, target, offset in CYCLIC_LINKS
    ]
    edges += [(f"r{rng.randrange(60)}", f"r{rng.randrange(60)}") for _ in range(90)]
    reachable = defaultdict(set)
    while any(
        not reachable[source] >= reachable[target] | {target}
        for source, target in edges
    ):
        for source, target in reversed(edges):
            reachable[source] |= reachable[target] | {target}
    nodes_by_component = defaultdict(set)
    for node, component in strongly_connected_components(
        create_dataframe(spark, EDGE_SCHEMA, edges)
    ).collect():
        nodes_by_component[component].add(node)
    cycle_edges = [
        (source, target) for source, target in edges if source in reachable[target]
    ]
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(cycle_edges)


@pytest.mark.parametrize("narrow", [1, 4, 1000])
def test_overlap_links_yield_same_components_as_pairwise_comparison(spark, narrow):
    rng = random.Random(5)
    baskets = defaultdict(set)
    for basket in range(260):
        pool_start = rng.randrange(200)
        pool, basket_size = (
            (range(pool_start, pool_start + 8), rng.randint(1, 6))
            if basket > 4
            else (range(260), 90)
        )
        for item in rng.sample(pool, basket_size):
            baskets[f"i{item}"].add(basket)
    baskets["hot"] = set(range(0, 260, 2))
    valid_links = {
        frozenset((left, right))
        for left, right in combinations(baskets, 2)
        if len(baskets[left] & baskets[right])
        >= max(3, len(baskets[left]) / 2, len(baskets[right]) / 2)
    }
    basket_items_df = create_dataframe(
        spark,
        "basket bigint, item string",
        [(basket, item) for item in baskets for basket in baskets[item]],
    )
    counts_df, links_df = overlap_links(basket_items_df, 3, Fraction(1, 2), narrow)
    assert dict(counts_df.collect()) == {
        item: len(basket_ids) for item, basket_ids in baskets.items()
    }
    assert set(map(frozenset, collect_sorted_rows(links_df))) <= valid_links
    assert find_connected_components(
        collect_sorted_rows(links_df)
    ) == find_connected_components(valid_links)
    assert len(find_connected_components(valid_links)) > 3


def test_large_baskets_produce_star_graph_instead_of_all_pairs(spark):
    basket_items_df = spark.range(60_000).selectExpr(
        "id % 3 AS basket", "string(id DIV 3) AS item"
    )
    _, links_df = overlap_links(basket_items_df, 3, Fraction(1, 4))
    assert links_df.count() == 19_999


@pytest.mark.parametrize("one_by_one", [3, 1024])
def test_reserve_in_order_matches_sequential_allocation(spark, one_by_one):
    rng = random.Random(6)
    queues = {
        f"m{stock}": (stock, [rng.choice([0.5, 1, 4, 30]) for _ in range(25)])
        for stock in (-5, 0, 1, 45, 200, 10**6)
    }
    # Each large demand slightly exceeds the remaining stock, so a running sum alone resolves very few rows.
    queues["stubborn"] = (
        20,
        [qty for step in range(7) for qty in (1, 20 - step - 0.5)],
    )
    rows, expected = [], []
    for model, (stock, demands) in queues.items():
        remaining_qty = Decimal(stock)
        for position, demand in enumerate(map(Decimal, demands)):
            is_reserved = demand <= remaining_qty
            remaining_qty -= demand * is_reserved
            rows.append((model, position, demand, Decimal(stock)))
            expected.append((model, position, is_reserved, remaining_qty))
    demands = create_dataframe(
        spark,
        "model string, turn int, demand_qty decimal(28,4), stock_qty decimal(28,4)",
        rows,
    )
    # Disable partition coalescing so that each model's demands span several partitions.
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        allocations_df = reserve_in_order(demands, "model", ["turn"], one_by_one)
    assert collect_sorted_rows(
        allocations_df, "model", "turn", "reserved", "left_qty"
    ) == sorted(expected)


def test_stratified_sample_has_exact_size_is_uniform_and_ignores_row_order(spark):
    sizes = {"one": 1, "twenty": 20, "twenty-one": 21, "large": 40_000}
    rows = [(stratum, item) for stratum, size in sizes.items() for item in range(size)]

    def draw_sample(rows, seed):
        return collect_sorted_rows(
            stratified_sample(
                create_dataframe(spark, "stratum string, item int", rows),
                ["stratum"],
                20,
                seed,
            )
        )

    sampled_rows = draw_sample(rows, seed=1)
    assert Counter(row[:1] + row[2:] for row in sampled_rows) == {
        (stratum, size, math.ceil(size / 20)): math.ceil(size / 20)
        for stratum, size in sizes.items()
    }
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert sampled_rows == draw_sample(rows[::-1], seed=1) != draw_sample(rows, seed=2)
    for get_bucket in (lambda item: item % 10, lambda item: item // 4000):
        counts = Counter(
            get_bucket(item) for stratum, item, *_ in sampled_rows if stratum == "large"
        )
        assert all(
            abs(counts[bucket] - 200) < 5 * math.sqrt(200) for bucket in range(10)
        )
