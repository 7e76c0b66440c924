"""Material requirements from the bill of materials (BOM), for open deliveries and past production output."""

from collections.abc import Collection
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, ifnull, lit, lpad

from bincard.codes import STOCK_LEDGERS
from bincard.functions.dates import format_ymd
from bincard.functions.quantities import to_amount, null_to_zero, total
from bincard.functions.wide import exact_product, rounded_product
from bincard.operators.aggregates import aggregate, union_all
from bincard.operators.graph import path_sums
from bincard.operators.joins import skew_join
from bincard.periods import Period, ymd
from bincard.plans import goods_ledger, part_ledger
from bincard.plans.goods.deliveries import open_demand
from bincard.plans.goods.stock import with_inventory
from bincard.plans.materials.bills import (
    valid_bom_lines,
    model_item,
    part_item,
    acyclic_bom_lines,
)
from bincard.scratch import materialize, materialize_with_counts
from bincard.sources.tables import TableMap

_ITEM_KEY = ("item", "item_cm", "is_model")


def material_shortages(
    tables: TableMap, run_date: date, company: str, sites: Collection[str]
) -> DataFrame:
    """Return the part shortages for open deliveries, with the first due date on which each part is short.

    Only net requirements (demand not covered by an item's own stock) propagate to its components.
    Items are netted level by level, each at its deepest BOM level, once all of its demand is known.
    Requirements propagate as increments per due date, so the number of dates bounds an item's row count.
    """
    lines = acyclic_bom_lines(tables, run_date)
    demand = with_inventory(
        open_demand(tables, run_date, company), tables, run_date, company, sites
    )
    pending = materialize(
        demand.select(
            model_item().alias("node"),
            lit(0).alias("level"),
            _usable_stock("inventory").alias("stock_qty"),
            "due_date",
            col("demand_qty").alias("added_qty"),
        )
    )
    reachable = path_sums(
        pending.selectExpr("0 AS origin", "node", "1D AS weight").distinct(), lines
    )
    stock = part_ledger.stock_as_of(tables, run_date).select(
        part_item().alias("node"), "balance"
    )
    parts = aggregate(reachable, ["node"], level=F.max("hops")).join(
        stock, "node", "left"
    )
    components = parts.select(
        col("node").alias("target"),
        "level",
        _usable_stock("balance").alias("stock_qty"),
    )
    lines = materialize(skew_join(lines, components, ["target"], "inner"))

    shortages = []
    for level in count():
        shortages.append(_compute_shortages(pending.where(col("level") == level)))
        next_pending = union_all(
            pending.where(col("level") > level),
            _propagate_to_components(shortages[-1], lines),
        )
        pending, remaining = materialize_with_counts(next_pending, lit(True))
        if not remaining:
            break
    return aggregate(
        union_all(*shortages).where("node.cm IS NOT NULL"),
        [col("node.name").alias("part_no"), "node.cm"],
        **{name: F.max(name) for name in ("required_qty", "stock_qty", "short_qty")},
        first_short_date=F.min("due_date"),
    )


def _usable_stock(stock_col: str) -> Column:
    return to_amount(greatest(stock_col, lit(0)))


def _compute_shortages(requirements: DataFrame) -> DataFrame:
    """Return each item's shortage dates, with the cumulative ``short_qty`` and its prior value, ``short_before``."""
    window = Window.partitionBy("node").orderBy("due_date")
    daily_totals = aggregate(
        requirements, ["node", "stock_qty", "due_date"], added_qty=total("added_qty")
    )
    cumulative = daily_totals.withColumn(
        "required_qty", to_amount(F.sum("added_qty").over(window))
    )
    shortages = cumulative.withColumn(
        "short_qty", to_amount(expr("required_qty - stock_qty"))
    ).where("short_qty > 0")
    return shortages.withColumn(
        "short_before", to_amount(expr("greatest(short_qty - added_qty, 0)"))
    )


def _propagate_to_components(shortages: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute incremental component requirements per due date, rounding up each BOM line's cumulative quantity."""
    parents = shortages.selectExpr(
        "node AS source", "due_date", "short_qty", "short_before"
    )
    current, previous = (
        rounded_product(exact_product(name, "qty"), ceil)
        for name in ("short_qty", "short_before")
    )
    requirements = skew_join(lines, parents, ["source"], "inner").withColumn(
        "share", to_amount(current - previous)
    )
    keys = [col("target").alias("node"), "level", "stock_qty", "due_date"]
    return aggregate(requirements, keys, added_qty=total("share * copies"))


def material_usage_variance(
    tables: TableMap, period: Period, company: str
) -> DataFrame:
    """Compare each part's monthly issues with the usage expected from daily output and that day's effective BOM.

    Output is inbound pallet quantity for a model and receipts for an assembly. Each BOM level is
    booked separately, so only a single-level explosion is applied.
    """
    produced = goods_ledger.pallet_moves(tables, period, company).where(
        f"{goods_ledger.IS_INBOUND} AND qty > 0"
    )
    entries = union_all(
        part_ledger.dated_movements(tables, period, STOCK_LEDGERS).withColumn(
            "source", part_item()
        ),
        produced.select(
            model_item().alias("source"),
            format_ymd("moved_at").alias("move_ymd"),
            "qty",
        ),
    )
    totals = materialize(_aggregate_outputs_and_issues(entries))
    outputs = totals.where("day IS NOT NULL").select(*_ITEM_KEY, "day", "booked_qty")
    issued = totals.where("day IS NULL").selectExpr(
        "month", "item AS part_no", "item_cm AS cm", "booked_qty AS issued"
    )

    lines = valid_bom_lines(tables).where(
        f"start_ymd <= '{ymd(period.last)}' AND '{ymd(period.first)}' < end_ymd"
    )
    lines = lines.withColumns(_item_key()).selectExpr(
        *_ITEM_KEY, "target.name AS part_no", "target.cm", "qty", "start_ymd", "end_ymd"
    )
    usage = skew_join(lines, outputs, _ITEM_KEY, "inner").withColumn(
        "ymd", lpad("day", 8, "0")
    )
    expected = usage.where("start_ymd <= ymd AND ymd < end_ymd").select(
        expr("day DIV 100 AS month"),
        "part_no",
        "cm",
        exact_product("booked_qty", "qty").alias("expected"),
    )
    comparison = aggregate(
        union_all(expected, issued),
        [lpad("month", 6, "0").alias("ym"), "part_no", "cm"],
        expected_qty=rounded_product(null_to_zero(F.sum("expected"))),
        issued_qty=total("issued"),
    )
    return comparison.withColumn(
        "variance_qty", to_amount(expr("issued_qty - expected_qty"))
    )


def _aggregate_outputs_and_issues(entries: DataFrame) -> DataFrame:
    """Sum each item's output per ``day`` and issues per ``month`` as ``booked_qty``; issue rows have a null day.

    Only output is joined to the BOM by date, so issues are aggregated by month before the shuffle.
    Days and months are ``yyyyMMdd`` and ``yyyyMM`` integers, which are more compact than strings.
    """
    movements = entries.where(f"{part_ledger.IS_ISSUE} OR qty > 0").withColumns(
        _item_key()
    )
    month = expr("int(move_ymd) DIV 100 AS month")
    day = expr(f"if({part_ledger.IS_ISSUE}, NULL, int(move_ymd)) AS day")
    return aggregate(movements, [*_ITEM_KEY, month, day], booked_qty=total("qty"))


def _item_key() -> dict[str, Column]:
    """Flatten the ``source`` struct into non-null key columns, which are cheaper to shuffle and join on."""
    name = col("source.name")
    cm = col("source.cm")
    return dict(zip(_ITEM_KEY, (name, ifnull(cm, lit("")), cm.isNull())))
