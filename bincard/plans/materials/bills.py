"""The bill of materials (BOM) as a directed graph, with edges from each parent to its components.

An item is a struct of ``name`` and ``cm``: a part's key, or a model's name with a null ``cm``.
A circular BOM is invalid, so plans exclude the lines that are part of a cycle, and
:func:`circular_bills` reports those cycles so they can be fixed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from bincard.codes import MODEL_PARENT, PART_PARENT
from bincard.operators.aggregates import aggregate
from bincard.operators.cleaning import normalize_keys
from bincard.operators.filters import filter_by_codes
from bincard.operators.graph import path_sums, strongly_connected_components
from bincard.operators.joins import skew_join
from bincard.periods import ymd
from bincard.plans.part_ledger import HAS_KEY
from bincard.scratch import materialize
from bincard.sources.tables import TableMap


def part_item() -> Column:
    return expr("struct(part_no AS name, cm)")


def model_item() -> Column:
    return expr("struct(model AS name, string(NULL) AS cm)")


def valid_bom_lines(tables: TableMap) -> DataFrame:
    """Return ``(source, target, qty, start_ymd, end_ymd)`` for lines with both endpoints and a positive quantity."""
    df = normalize_keys(
        filter_by_codes(
            tables["bill_of_materials"], {"parent_kind": [MODEL_PARENT, PART_PARENT]}
        )
    )
    parent_is_model = f"parent_kind = '{MODEL_PARENT}'"
    valid_lines = df.where(
        f"qty > 0 AND {HAS_KEY} AND parent <> '' AND ({parent_is_model} OR parent_cm IS NOT NULL)"
    )
    parent = expr(
        f"struct(parent AS name, if({parent_is_model}, NULL, parent_cm) AS cm)"
    )
    return valid_lines.select(
        parent.alias("source"),
        part_item().alias("target"),
        "qty",
        "start_ymd",
        "end_ymd",
    )


def acyclic_bom_lines(tables: TableMap, as_of: date) -> DataFrame:
    """Return the acyclic lines effective on ``as_of``, merging duplicates into one row with their total ``weight``."""
    lines, _ = _find_lines_and_cycles(tables, as_of)
    acyclic = lines.where("(source_loop = target_loop) IS NOT TRUE")
    return materialize(
        acyclic.selectExpr(
            "source", "target", "qty", "copies", "double(qty) * copies AS weight"
        )
    )


def explode_bills(tables: TableMap, as_of: date) -> DataFrame:
    """Explode each model's BOM into per-unit part quantities, with each part's minimum and maximum level."""
    lines = acyclic_bom_lines(tables, as_of)
    parents = lines.selectExpr("source AS node").distinct()
    models = parents.where("node.cm IS NULL").selectExpr(
        "node.name AS origin", "node", "1D AS weight"
    )
    exploded = aggregate(
        path_sums(models, lines),
        ["origin", "node"],
        qty_per_unit=F.sum("weight"),
        min_level=F.min("hops"),
        max_level=F.max("hops"),
    )
    return skew_join(
        exploded, parents.withColumn("is_parent", lit(True)), ["node"]
    ).selectExpr(
        "origin AS model",
        "node.name AS part_no",
        "node.cm",
        "qty_per_unit",
        "min_level",
        "max_level",
        "is_parent IS NULL AS is_leaf",
    )


def circular_bills(tables: TableMap, as_of: date) -> DataFrame:
    """Return each part in a cycle, with the cycle's minimum key, its size and the number of models that reach it."""
    lines, members = _find_lines_and_cycles(tables, as_of)
    cycles = aggregate(
        members, ["component"], lowest=F.min("node"), loop_size=count("*")
    )

    # Contracting each cycle to one node gives a DAG, which can be traversed in reverse to find the cycles' ancestors.
    reverse_edges = lines.selectExpr(
        "ifnull(target_loop, target) AS source", "ifnull(source_loop, source) AS target"
    )
    reverse_edges = materialize(
        reverse_edges.where("source <> target")
        .distinct()
        .withColumn("weight", lit(1.0))
    )
    ancestors = path_sums(
        cycles.selectExpr("component AS origin", "component AS node", "1D AS weight"),
        reverse_edges,
    )
    model_counts = aggregate(
        ancestors.where("node.cm IS NULL"),
        [col("origin").alias("component")],
        models=count_distinct("node"),
    )
    return skew_join(
        members, cycles.join(model_counts, "component", "left"), ["component"]
    ).selectExpr(
        "node.name AS part_no",
        "node.cm",
        "lowest.name AS loop_part_no",
        "lowest.cm AS loop_cm",
        "loop_size",
        "ifnull(models, 0) AS models_affected",
    )


def _find_lines_and_cycles(
    tables: TableMap, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct effective lines, tagged with each endpoint's cycle (if any), and the cycle members."""
    effective_lines = valid_bom_lines(tables).where(
        f"start_ymd <= '{ymd(as_of)}' AND '{ymd(as_of)}' < end_ymd"
    )
    lines = materialize(
        aggregate(effective_lines, ["source", "target", "qty"], copies=count("*"))
    )
    members = strongly_connected_components(lines.where("source.cm IS NOT NULL"))
    for endpoint in ("source", "target"):
        lines = skew_join(lines, members.toDF(endpoint, f"{endpoint}_loop"), [endpoint])
    return lines, members
