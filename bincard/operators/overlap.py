"""Co-occurrence graph of items that frequently share baskets, for baskets of any size."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    expr,
    greatest,
    ifnull,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from bincard.operators.aggregates import aggregate, union_all
from bincard.operators.graph import connected_components
from bincard.operators.joins import skew_join, salted_join
from bincard.operators.running import add_running_aggregates
from bincard.operators.skew import find_hot_keys
from bincard.scratch import materialize, materialize_with_counts

# Pairs are enumerated for baskets up to this size. The threshold selects the algorithm and does not affect results.
MAX_NARROW_BASKET_SIZE = 32
# Approximate initial size of the comparison groups in a wide basket, and its growth factor per iteration.
FIRST_GROUP, GROUP_GROWTH = 8, 16


def overlap_links(
    members: DataFrame,
    min_overlap: int,
    min_overlap_ratio: Fraction,
    max_narrow_size: int = MAX_NARROW_BASKET_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Return ``(item, baskets)`` counts and ``(source, target)`` edges for distinct ``(basket, item)`` rows.

    A pair of items qualifies if they share at least ``min_overlap`` baskets and at least
    ``min_overlap_ratio`` of each item's baskets. A wide basket can have too many pairs to enumerate,
    so the edges are a subset of the qualifying pairs with exactly the same connected components.
    Pairs are enumerated only for narrow baskets, and only for items frequent enough to qualify.
    Wide baskets are searched by :func:`_wide_links` and otherwise used only to verify candidates.
    """
    members = materialize(members)
    wide_baskets = materialize(
        aggregate(members, ["basket"], width=count("*")).where(
            col("width") > max_narrow_size
        )
    )
    members = salted_join(
        members,
        wide_baskets,
        ["basket"],
        find_hot_keys(wide_baskets, ["basket"], "width"),
    )

    ratio_threshold = expr(
        f"(baskets * {min_overlap_ratio.numerator} - 1) DIV {min_overlap_ratio.denominator} + 1"
    )
    items = aggregate(
        members, ["item"], baskets=count("*"), wide_baskets=count("width")
    )
    items = materialize(
        items.withColumn("needed", greatest(ratio_threshold, lit(min_overlap)))
    )
    frequent_items = items.where("baskets >= needed")
    members = salted_join(
        members,
        frequent_items,
        ["item"],
        find_hot_keys(items, ["item"], "baskets"),
        "inner",
    )

    wide_members = materialize(members.where("width IS NOT NULL"))
    prefix_edges, heads = _wide_candidates(wide_members)
    candidates = materialize(_narrow_candidates(members.where("width IS NULL")))
    edges = [
        prefix_edges,
        candidates.where("lacking <= 0"),
        _verify_candidates(wide_members, candidates.where("lacking > 0")),
    ]
    return items.select("item", "baskets"), _wide_links(
        wide_members, heads, union_all(*edges)
    )


def _narrow_candidates(members: DataFrame) -> DataFrame:
    """Return candidate pairs from narrow baskets, with the number of shared baskets still required in ``lacking``."""
    item = struct("item", "baskets", "wide_baskets", "needed")
    baskets = aggregate(members, ["basket"], items=sort_array(collect_list(item)))
    pairs = (
        baskets.selectExpr("items", "posexplode(items) AS (place, one)")
        .selectExpr("one", "explode(slice(items, place + 2, size(items))) AS other")
        .where("one.baskets >= other.needed AND other.baskets >= one.needed")
        .selectExpr(
            "one.item AS source",
            "other.item AS target",
            "greatest(one.needed, other.needed) AS needed",
            "least(one.wide_baskets, other.wide_baskets) AS possible",
        )
    )
    pair_counts = aggregate(pairs, pairs.columns, lacking=col("needed") - count("*"))
    return pair_counts.where("lacking <= possible").select(
        "source", "target", "lacking"
    )


def _wide_candidates(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return confirmed edges and per-basket representatives for items that could qualify on wide baskets alone.

    Baskets are ranked by descending width. By the last basket that a qualifying pair shares, both
    items have reached their required basket count. An item is therefore considered only once it
    reaches that count, and the widest baskets are never searched. Items with an identical basket
    prefix qualify with each other, so the one with the lowest threshold (``head``) represents them
    all. The k-th widest basket thus has fewer than 2^k items to compare, regardless of its size.
    """
    widest_first = [-col("width"), pmod(F.hash("basket"), lit(64))]
    # Two independent hashes form a 128-bit fingerprint of the basket prefix.
    prefixes = add_running_aggregates(
        members.where("wide_baskets >= needed"),
        ["item"],
        blocks=widest_first,
        order=[*widest_first, "basket"],
        depth=(F.sum, lit(1)),
        print1=(bit_xor, xxhash64(lit(1), "basket")),
        print2=(bit_xor, xxhash64(lit(2), "basket")),
    )
    prefixes = materialize(prefixes.where("depth >= needed"))
    prefix_key = ["basket", "print1", "print2"]
    heads = aggregate(
        prefixes, prefix_key, head=F.min(struct("needed", "item", "depth"))
    )

    prefix_edges = skew_join(prefixes, heads, prefix_key, "inner").selectExpr(
        "head.item AS source", "item AS target"
    )
    return prefix_edges.where("source <> target"), heads.select("basket", "head")


def _wide_links(members: DataFrame, heads: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend ``edges`` to connect each basket's representatives (``heads``) as an all-pairs comparison would.

    Representatives are first compared in small random groups, which connects nearly all of them in
    a dense graph. Later iterations use larger groups, up to the whole basket, but only for
    representatives still outside their basket's largest connected component.
    """
    head_counts = aggregate(heads, ["basket"], heads=count("*")).where("heads > 1")
    heads, remaining = materialize_with_counts(
        skew_join(heads, head_counts, ["basket"], "inner"), lit(True)
    )
    labelled = outside = heads.withColumn("component", col("head.item"))
    edges = edges.select("source", "target")
    group_size = FIRST_GROUP
    while remaining:
        new_edges = _verify_candidates(members, _rivals(outside, labelled, group_size))
        edges = materialize(edges.union(new_edges.select("source", "target")))
        pending_heads = heads.where(col("heads") > group_size).withColumn(
            "node", col("head.item")
        )
        if pending_heads.isEmpty():
            break
        labelled = skew_join(pending_heads, connected_components(edges), ["node"])
        labelled = materialize(
            labelled.withColumn("component", ifnull("component", "node"))
        )
        component_sizes = aggregate(labelled, ["basket", "component"], share=count("*"))
        largest = aggregate(
            component_sizes,
            ["basket"],
            largest=expr("max(struct(share, component)).component"),
        )
        outside = skew_join(labelled, largest, ["basket"]).where("component <> largest")
        outside, remaining = materialize_with_counts(outside, lit(True))
        group_size *= GROUP_GROWTH
    return edges


def _rivals(outside: DataFrame, heads: DataFrame, group: int) -> DataFrame:
    """Return candidate pairs between ``outside`` and ``heads`` in the same hash bucket but different components."""
    bucket = expr(f"pmod(xxhash64(basket, head.item), ceil(heads / {group}))").alias(
        "place"
    )
    left = outside.select("basket", bucket, struct("head.*", "component").alias("one"))
    right = heads.select("basket", bucket, struct("head.*", "component").alias("other"))
    is_candidate = "one.component <> other.component AND one.depth >= other.needed AND other.depth >= one.needed"
    pairs = skew_join(left, right, ["basket", "place"], "inner").where(is_candidate)
    return pairs.selectExpr(
        "least(one.item, other.item) AS source",
        "greatest(one.item, other.item) AS target",
        "greatest(one.needed, other.needed) AS lacking",
    ).distinct()


def _verify_candidates(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep the candidate pairs that share at least ``lacking`` baskets in ``members``."""
    source_baskets = skew_join(
        candidates, members.selectExpr("item AS source", "basket"), ["source"], "inner"
    )
    shared_baskets = source_baskets.join(
        members.selectExpr("item AS target", "basket"), ["target", "basket"]
    )
    return aggregate(
        shared_baskets, ["source", "target", "lacking"], found=count("*")
    ).where("found >= lacking")
