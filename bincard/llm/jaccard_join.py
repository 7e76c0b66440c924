"""Exact Jaccard similarity join of documents on word shingles, using prefix trees.

Two documents are *similar* if the intersection of their shingle sets is at least ``percent`` percent
of the union. Words are split on ASCII whitespace, with A to Z lowercased.

1. Identical shingle sets are deduplicated, so exact duplicates add no further cost.
2. Prefix filtering: similar sets share several shingles within a short prefix of the global order. Only
   the prefixes are shuffled, to form *blocks* such that every similar pair shares one. Most sets are in no block.
3. The sets in each block are indexed in a prefix tree and joined locally (``prefix_tree``).
4. Large blocks are partitioned into chunks, so a task holds one or two chunks rather than the whole block.

Shingles are compared by 58-bit hash and whole sets by 128-bit hash.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    expr,
    first,
    greatest,
    ifnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from bincard.llm.arrays import Packed
from bincard.llm.documents import (
    broadcast_if_small,
    join_findings,
    with_isolated_columns,
    map_batches,
    text_key,
)
from bincard.llm.prefix_tree import PrefixTree
from bincard.llm.shingles import estimate_shingle_frequencies, shingle_sets
from bincard.operators.graph import connected_components
from bincard.operators.joins import skew_join
from bincard.scratch import materialize, materialize_with_counts, materialized

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
# Target number of sets per chunk, reduced proportionally for sets larger than _TYPICAL_SHINGLE_COUNT.
CHUNK_SETS = 500

_TYPICAL_SHINGLE_COUNT = 1_000
# Up to this many chunks, pairing all of them replicates a set no more than partitioning the block twice.
_FEW_CHUNKS_THRESHOLD = 3
# The prefix length is the number of shingles a similar set may lack, plus a minimum overlap (the *witnesses*).
# Similar sets then share at least that many prefix shingles, which unrelated texts rarely do by chance.
_LEAST_WITNESSES, _SHINGLES_PER_WITNESS = 3, 50
_TILE_KEY = ["block", "chunk", "other"]


@materialized
def near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    chunk_sets: int = CHUNK_SETS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``(doc_id, text_key, n_shingles, component_id, leads)`` for every row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``leads`` flags that
    representative. Null or wordless text has an empty set and matches nothing. Duplicate rows get the
    same result. Different texts with the same id are separate documents. Null ids sort last, so
    ``component_id`` is null only if the component has no other id.

    The cost of a cluster scales with its size rather than its number of pairs, because sets already
    known to be connected are not compared again.
    """
    candidates = _build_candidates(docs, width, percent)
    components = _find_components(candidates, percent, chunk_sets)
    sets = _assign_components(
        candidates.sets.select("set_id", "fingerprint", "doc_id", "text_key"),
        components,
    )
    representatives = sets.groupBy("component").agg(_first_document().alias("leader"))
    representative_lookup = skew_join(sets, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    return candidates.documents.join(
        representative_lookup, "fingerprint", "left"
    ).selectExpr(
        "doc_id",
        "text_key",
        "n_shingles",
        "if(leader IS NULL, doc_id, leader.doc_id) AS component_id",
        "leader IS NULL OR leader.doc_id <=> doc_id AND leader.text_key = text_key AS leads",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Keep each cluster's representative row, unchanged. Ties on id and text are broken arbitrarily.

    Rows without words belong to no cluster and are all kept.
    """
    clustered = near_duplicate_groups(docs, width, percent).where("n_shingles > 0")
    duplicate_keys = materialize(
        clustered.groupBy("doc_id", "text_key", "leads")
        .count()
        .where("NOT leads OR count > 1")
    )
    tied_keys = duplicate_keys.where("leads")

    def deduplicate(df: DataFrame) -> DataFrame:
        unique_rows = join_findings(df, broadcast_if_small(duplicate_keys), "anti")
        if tied_keys.isEmpty():
            return unique_rows
        tied_rows = join_findings(df, broadcast_if_small(tied_keys), "semi")
        return unique_rows.union(tied_rows.dropDuplicates(["doc_id", "text_key"]))

    return with_isolated_columns(docs, deduplicate)


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    chunk_sets: int = CHUNK_SETS,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set.

    A set is identified by its smallest ``doc_id``. Returns ``(left_id, right_id, n_shared, n_union)`` and,
    for every row, ``(doc_id, representative_id)``, with a null representative for an empty set. Edge cases
    are handled as in :func:`near_duplicate_groups`; use that if a cluster has too many pairs to list.
    """
    candidates = _build_candidates(docs, width, percent)

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        sets = Packed.of_lists(tile["shingles"].combine_chunks())
        matches = [
            np.stack(np.broadcast_arrays(*matches))
            for matches in PrefixTree(sets).links(percent)
        ]
        left, right, n_shared = np.concatenate(
            [np.empty((3, 0), np.int64), *matches], axis=1
        )
        n_union = sets.lengths[left] + sets.lengths[right] - n_shared
        return pa.table(
            [tile["doc_id"].take(left), tile["doc_id"].take(right), n_shared, n_union],
            list("absu"),
        )

    tiles = _crossed(_with_chunk_counts(candidates.members, lit(True), chunk_sets))
    pairs = (
        tiles.join(candidates.shingles, "set_id")
        .groupBy(*_TILE_KEY)
        .applyInArrow(find_tile_pairs, "a long, b long, s long, u long")
    )
    representative_lookup = candidates.sets.selectExpr(
        "fingerprint", "doc_id AS representative_id"
    )
    return (
        pairs.selectExpr(
            "least(a, b) left_id", "greatest(a, b) right_id", "s n_shared", "u n_union"
        ).distinct(),
        candidates.documents.join(representative_lookup, "fingerprint", "left").select(
            "doc_id", "representative_id"
        ),
    )


class _Candidates(NamedTuple):
    """Materialized tables: all documents, the distinct sets, the members of each block, and their shingles."""

    documents: DataFrame
    sets: DataFrame
    members: DataFrame
    shingles: DataFrame


def _build_candidates(docs: DataFrame, width: int, percent: int) -> _Candidates:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the threshold must be from 1 to 100 percent"
        )
    docs = docs.select(col("doc_id").cast("long"), "text")
    frequencies_bc = docs.sparkSession.sparkContext.broadcast(
        estimate_shingle_frequencies(docs, width)
    )

    def compute_signatures(batch: pa.RecordBatch) -> Sequence:
        sets = shingle_sets(batch["text"], width, frequencies_bc.value)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        sizes = np.array(list(map(len, sets)))
        prefix_lengths = (
            sizes * (100 - percent) // 100
            + sizes // _SHINGLES_PER_WITNESS
            + _LEAST_WITNESSES
        )
        prefixes = Packed.of_rows(
            [shingles[:length] for shingles, length in zip(sets, prefix_lengths)]
        )
        return (
            batch["doc_id"],
            batch["text_key"],
            sizes,
            fingerprints,
            prefixes.to_lists(),
        )

    def compute_shingles(batch: pa.RecordBatch) -> Sequence:
        sets = Packed.of_rows(shingle_sets(batch["text"], width, frequencies_bc.value))
        return batch["set_id"], batch["doc_id"], batch["copies"], sets.to_lists()

    schema = "doc_id long, text_key long, n_shingles long, fingerprint binary, prefix array<long>"
    documents = materialize(
        map_batches(
            docs.select("doc_id", text_key(), "text"), compute_signatures, schema
        )
    )
    sets = materialize(
        documents.where("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(
            _first_document().alias("first"),
            first("prefix").alias("prefix"),
            count("*").alias("copies"),
        )
        .select(
            monotonically_increasing_id().alias("set_id"),
            "*",
            "first.doc_id",
            "first.text_key",
        )
        .drop("first")
    )
    members = _assign_blocks(sets, percent)
    candidate_keys = materialize(
        sets.select("set_id", "doc_id", "text_key", "copies").join(
            members, "set_id", "semi"
        )
    )
    schema = "set_id long, doc_id long, copies long, shingles array<long>"
    full_sets = materialize(
        map_batches(
            join_findings(docs, broadcast_if_small(candidate_keys), "inner"),
            compute_shingles,
            schema,
        )
    )
    # Only sets with multiple copies can come from duplicate rows, so only those need deduplicating.
    shingles = full_sets.where("copies = 1").union(
        full_sets.where("copies > 1").dropDuplicates(["set_id"])
    )
    return _Candidates(documents.drop("prefix"), sets, members, shingles.drop("copies"))


@materialized
def _assign_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``(block, set_id, n_shingles)`` such that any two similar sets share at least one block.

    A set's primary blocking key (``home``) is its most frequent prefix shingle, which near-duplicates tend
    to share. It is also assigned to higher-ranked blocks (``host``) whose sets collectively contain enough
    of its prefix shingles.
    """

    def build_min_overlap_sql(size: str) -> str:
        return f"least({size}, {size} DIV {_SHINGLES_PER_WITNESS} + {_LEAST_WITNESSES})"

    # A pair's minimum overlap comes from its smaller set, where those shingles fall within an even shorter prefix.
    in_short_prefix = expr(
        f"place < n_shingles * {100 - percent} DIV {100 + percent} + {build_min_overlap_sql('n_shingles')}"
    )
    min_overlap = build_min_overlap_sql(f"(n_shingles * {percent} + 99) DIV 100")

    postings = sets.select(
        "set_id", "n_shingles", posexplode("prefix").alias("place", "shingle")
    )
    shingle_counts = postings.groupBy("shingle").agg(
        count("*").alias("sharers"), bool_or(in_short_prefix).alias("early")
    )
    shared_shingles = materialize(
        shingle_counts.where("sharers > 1 AND early").drop("early")
    )

    set_window = Window.partitionBy("set_id")
    window_columns = {
        "home": F.max(struct("sharers", "shingle")).over(set_window),
        "count": count("*").over(set_window),
    }
    keyed_postings = (
        postings.join(shared_shingles, "shingle")
        .withColumns(window_columns)
        .where(f"count >= {min_overlap}")
    )
    keyed_postings = materialize(
        keyed_postings.select("set_id", "n_shingles", "shingle", "home")
    )
    shingle_blocks = materialize(
        keyed_postings.selectExpr("shingle", "home AS host").distinct()
    )

    assignments = keyed_postings.join(shingle_blocks, "shingle").where("host >= home")
    assignments = assignments.selectExpr(
        "host.shingle AS block", "set_id", "n_shingles", "shingle"
    )
    assignments = assignments.withColumn(
        "count", count("*").over(Window.partitionBy("block", "set_id"))
    )
    assignments = materialize(
        assignments.where(f"count >= {min_overlap}").drop("count")
    )

    # Sets can share a blocking key and little else, so reapply the overlap filter within each block.
    shared_in_block = assignments.groupBy("block", "shingle").count().where("count > 1")
    members = (
        skew_join(assignments, shared_in_block, ["block", "shingle"], "semi")
        .groupBy("block", "set_id", "n_shingles")
        .count()
    )
    return members.where(f"count >= {min_overlap}").drop("count")


def _find_components(found: _Candidates, percent: int, chunk_sets: int) -> DataFrame:
    """Return ``(node, component)`` for every set that is similar to at least one other."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        """Emit an edge from each set to the smallest set id in its component within this tile, omitting self-loops."""
        ids = tile["set_id"].to_numpy()
        labels = ids.copy()
        for node, neighbours, _ in PrefixTree(
            Packed.of_lists(tile["shingles"].combine_chunks())
        ).links(percent):
            if (labels[neighbours] != labels[node]).any():
                labels_to_merge = np.append(labels[neighbours], labels[node])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return pa.table({"source": ids, "target": labels}).filter(ids != labels)

    def compute_edges(tiles: DataFrame) -> DataFrame:
        tile_shingles = broadcast_if_small(tiles).join(
            found.shingles.drop("doc_id"), "set_id"
        )
        return materialize(
            tile_shingles.groupBy(*_TILE_KEY).applyInArrow(
                build_spanning_forest, "source long, target long"
            )
        )

    # Hash-partition large blocks twice, with different salts, to connect near-duplicates across chunks.
    is_large = col("open_chunks") > _FEW_CHUNKS_THRESHOLD
    members, n_in_large_blocks = materialize_with_counts(
        _with_chunk_counts(found.members, lit(True), chunk_sets), is_large
    )
    salted = members.where(is_large).selectExpr("*", "explode(array(0, 1)) AS other")
    salted = salted.selectExpr(
        "block",
        "pmod(xxhash64(set_id, other), open_chunks) AS chunk",
        "other",
        "set_id",
    )
    initial_edges = compute_edges(
        _crossed(members.where(~is_large)).unionByName(salted)
    )
    components = connected_components(initial_edges)
    if not n_in_large_blocks:
        return components

    # Any edge that could still merge components has an endpoint outside its block's largest component.
    labelled = materialize(
        _assign_components(
            members.where(is_large).select(*found.members.columns), components
        )
    )
    sizes = labelled.groupBy("block", "component").count()
    largest = sizes.groupBy("block").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    is_outside = expr("component <> largest")
    labelled, n_outside = materialize_with_counts(
        skew_join(labelled, largest, ["block"]), is_outside
    )
    if not n_outside:
        return components
    remaining_edges = compute_edges(
        _crossed(_with_chunk_counts(labelled, is_outside, chunk_sets))
    )
    return connected_components(initial_edges.union(remaining_edges))


def _with_chunk_counts(
    members: DataFrame, is_open: Column, chunk_sets: int
) -> DataFrame:
    """Add per-block chunk counts for open members (those still to be compared) and closed members (the rest)."""

    def count_chunks(condition: Column) -> Column:
        weight = F.sum(
            when(condition, greatest("n_shingles", lit(_TYPICAL_SHINGLE_COUNT)))
        )
        return least(
            ceil(weight / (chunk_sets * _TYPICAL_SHINGLE_COUNT)),
            ceil(count_if(condition) / 2),
        )

    flagged = members.withColumn("is_open", is_open)
    counts = flagged.groupBy("block").agg(
        count_chunks(col("is_open")).alias("open_chunks"),
        count_chunks(~col("is_open")).alias("closed_chunks"),
    )
    return skew_join(flagged, counts, ["block"])


def _crossed(members: DataFrame) -> DataFrame:
    """Build tiles that pair each open chunk once with every other chunk in its block. Open chunks are numbered first."""
    chunk_sql = "if(is_open, pmod(xxhash64(set_id), open_chunks), open_chunks + pmod(xxhash64(set_id), closed_chunks))"
    partner_chunks_sql = "sequence(0, open_chunks + if(is_open, closed_chunks, 0) - 1)"
    return (
        members.where("open_chunks > 0")
        .selectExpr(
            "*", f"{chunk_sql} AS own", f"explode({partner_chunks_sql}) AS partner"
        )
        .where("partner <> own OR open_chunks + closed_chunks = 1")
        .selectExpr(
            "block",
            "least(own, partner) AS chunk",
            "greatest(own, partner) AS other",
            "set_id",
        )
    )


def _assign_components(sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("component", ifnull("component", "set_id"))


def _first_document() -> Column:
    return F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_key"))
