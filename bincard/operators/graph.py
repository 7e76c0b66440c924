"""Iterative graph algorithms on a ``(source, target)`` edge table.

State is materialized to a scratch table after each pass, which truncates the lineage and limits
recomputation after an executor failure to that pass. None of the algorithms has a depth limit.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)

from bincard.operators.aggregates import aggregate, union_all
from bincard.operators.joins import skew_join
from bincard.scratch import materialize, materialize_with_counts

HOPS_PER_PASS = 5


def shortest_hops(
    edges: DataFrame, origin: str, hops_per_pass: int = HOPS_PER_PASS
) -> DataFrame:
    """Run a breadth-first search over directed edges, with no depth limit.

    Returns ``(node, hops, parent)`` for every node in the edge table. ``parent`` is the smallest
    predecessor on a shortest path from ``origin``. Both ``hops`` and ``parent`` are null for unreachable nodes.
    """
    # Self-loops carry already visited nodes through to the next hop.
    adjacency = materialize(_add_self_loops(edges))
    nodes = adjacency.where("source = target").select(col("source").alias("node"))
    visited = nodes.where(col("node") == origin).selectExpr(
        "node", "0 AS hops", "string(NULL) AS parent"
    )
    out_edges = adjacency.withColumnRenamed("source", "node")
    candidate = expr(
        "if(node = target, struct(hops, parent), struct(hops + 1 AS hops, node AS parent))"
    )

    for depth in count(0, hops_per_pass):
        for level in range(depth, depth + hops_per_pass):
            messages = skew_join(out_edges, visited, ["node"], "inner").where(
                f"node = target OR hops = {level}"
            )
            visited = aggregate(messages, ["target"], best=F.min(candidate)).selectExpr(
                "target AS node", "best.*"
            )
        visited, frontier_size = materialize_with_counts(
            visited, col("hops") == depth + hops_per_pass
        )
        if not frontier_size:
            return nodes.join(visited, "node", "left")


def connected_components(
    edges: DataFrame, hops_per_pass: int = HOPS_PER_PASS
) -> DataFrame:
    """Return ``(node, component)`` for every node in the edge table; a component's ID is one of its nodes.

    Each pass merges every node into the nearby node with the lowest hash, then continues on the
    contracted graph. Ordering by hash rather than node ID shrinks even a long chain by a constant
    factor, so the number of passes is logarithmic in the graph size. (Randomised contraction:
    Bögeholz, Brand and Todor, "In-database connected component analysis", 2020.)
    """
    mappings = []
    for seed in count():
        adjacency = _add_self_loops(edges, both_ways=True)
        adjacency, edge_count = materialize_with_counts(
            adjacency, expr("source <> target")
        )
        if mappings and not edge_count:
            break
        mappings.append(materialize(_nearby_leaders(adjacency, seed, hops_per_pass)))
        edges = _renamed(
            _renamed(adjacency, "source", mappings[-1]), "target", mappings[-1]
        ).where("source < target")

    components = mappings[0].withColumnRenamed("leader", "component")
    for mapping in mappings[1:]:
        components = _renamed(components, "component", mapping)
    return components.select("node", "component")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node on a cycle; a component's ID is one of its nodes.

    Each node is labelled with its lowest-hash ancestor and lowest-hash descendant. If both are the
    same node, it belongs to that node's component. An edge whose endpoints differ in either label
    cannot be on a cycle, so it is dropped, splitting the remaining graph before recolouring (Orzan, 2004).
    """
    edges = edges.select("source", "target").distinct()
    components = [edges.selectExpr("source AS node", "source AS component").limit(0)]
    for seed in count():
        edges, edge_count = _trim_edges(edges)
        if not edge_count:
            return materialize(union_all(*components))
        colours = _propagate_colours(edges, seed)
        same_colour = skew_join(
            edges, colours.withColumnRenamed("node", "source"), ["source"], "inner"
        )
        same_colour = materialize(
            skew_join(
                same_colour,
                colours.toDF("target", "colour"),
                ["target", "colour"],
                "left_semi",
            )
        )
        cycle_edges = same_colour.where("colour.above = colour.below")
        components.append(
            cycle_edges.selectExpr(
                "source AS node", "colour.above.node AS component"
            ).distinct()
        )
        edges = same_colour.where("colour.above <> colour.below").select(
            "source", "target"
        )


def path_sums(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Traverse all paths in a weighted DAG from the ``(origin, node, weight)`` rows of ``start_nodes``.

    Returns ``(origin, node, hops, weight)``, summing the product of the weights along each path of
    length ``hops`` (at least 1). Converging paths are aggregated at each hop, so they are never enumerated.
    """
    out_edges = edges.selectExpr("source AS node", "target", "weight AS factor")
    levels, frontier, has_more = [], start_nodes, True
    while has_more:
        messages = skew_join(frontier, out_edges, ["node"], "inner")
        totals = aggregate(
            messages,
            ["origin", col("target").alias("node")],
            weight=expr("sum(weight * factor)"),
        )
        frontier, has_more = materialize_with_counts(totals, lit(True))
        levels.append(frontier.withColumn("hops", lit(len(levels) + 1)))
    return union_all(*levels)


def _trim_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Prune edges with no predecessor or no successor, repeating while each pass removes at least 10%."""
    edges, edge_count = materialize_with_counts(edges, lit(True))
    previous_count = 2 * edge_count
    while 0 < edge_count <= 0.9 * previous_count:
        with_predecessor = skew_join(
            edges,
            edges.selectExpr("target AS source").distinct(),
            ["source"],
            "left_semi",
        )
        pruned = skew_join(
            with_predecessor,
            edges.selectExpr("source AS target").distinct(),
            ["target"],
            "left_semi",
        )
        previous_count, (edges, edge_count) = edge_count, materialize_with_counts(
            pruned, lit(True)
        )
    return edges, edge_count


def _propagate_colours(edges: DataFrame, seed: int) -> DataFrame:
    """Compute each node's ``colour``: its lowest-hash ancestor (``above``) and descendant (``below``).

    Each label is a ``(hash, node)`` struct and may refer to the node itself. Labels propagate along
    edges in both directions. Pointer jumping also fetches a label from a node whose distance
    doubles each pass, so long chains and cycles converge in few passes.
    """
    adjacency = edges.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (down, node, target)"
    )
    initial_label = struct(xxhash64("node", lit(seed)).alias("hash"), "node")
    endpoints = adjacency.selectExpr(
        "down", "stack(2, node, NULL, target, node) AS (node, distant)"
    )
    state = aggregate(endpoints, ["down", "node"], distant=F.min("distant")).withColumn(
        "label", initial_label
    )
    state, changed = materialize(state), True
    while changed:
        jump_edges = state.selectExpr(
            "down", "distant AS node", "node AS target", "true AS jumps"
        )
        messages = skew_join(
            union_all(adjacency, jump_edges), state, ["down", "node"], "inner"
        )
        messages = messages.selectExpr(
            "down", "target AS node", "label", "if(jumps, distant, NULL) AS distant"
        )
        state = aggregate(
            union_all(
                messages, state.selectExpr("down", "node", "label", "label AS before")
            ),
            ["down", "node"],
            **{name: F.min(name) for name in ("label", "distant", "before")},
        )
        state, changed = materialize_with_counts(state, expr("label <> before"))
    colour = expr(
        "struct(min(label) FILTER (WHERE down) AS above, min(label) FILTER (WHERE NOT down) AS below)"
    )
    return materialize(aggregate(state, ["node"], colour=colour))


def _add_self_loops(edges: DataFrame, both_ways: bool = False) -> DataFrame:
    endpoints = [("source", "target"), ("source", "source"), ("target", "target")]
    endpoints += [("target", "source")] if both_ways else []
    edge_structs = [
        struct(col(src).alias("source"), col(dst).alias("target"))
        for src, dst in endpoints
    ]
    return edges.select(inline(array(*edge_structs))).distinct()


def _nearby_leaders(adjacency: DataFrame, seed: int, max_hops: int) -> DataFrame:
    """Return ``(node, leader)``, where the leader is the lowest-hash node within ``max_hops`` hops."""
    min_leader = F.min(struct(xxhash64("leader", lit(seed)), "leader"))["leader"]
    out_edges = adjacency.withColumnRenamed("source", "node")
    messages = adjacency.withColumnRenamed("source", "leader")
    for _ in range(max_hops):
        leaders = aggregate(messages, [col("target").alias("node")], leader=min_leader)
        messages = skew_join(out_edges, leaders, ["node"], "inner")
    return leaders


def _renamed(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    joined = skew_join(df, leaders.withColumnRenamed("node", column), [column])
    return joined.withColumn(column, coalesce("leader", column)).drop("leader")
