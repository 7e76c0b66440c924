"""Finished-goods stock: opening balance plus inbound pallets, minus outbound pallets and shipments.

Export sales, domestic sales and transfers are reported separately and are not part of this calculation.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from bincard.functions.dates import as_date, format_iso_date, parse_ym
from bincard.functions.labels import factory_code, null_to_empty
from bincard.functions.quantities import to_amount, null_to_zero, total
from bincard.operators.aggregates import (
    aggregate,
    sort_rows,
    subtotals,
    sum_by,
    union_all,
)
from bincard.operators.joins import skew_join, sum_per_model
from bincard.operators.timeline import each_day, month_to_date_levels, or_whole_month
from bincard.periods import Period
from bincard.plans import goods_ledger as ledger
from bincard.sources.tables import TableMap

GOODS_TABLES = (
    "models",
    "stock_balance",
    "assortments",
    "delivery_loads",
    "delivery_lines",
)
PALLET_GROUP = ("moved_at", "direction", "model", "pallet_type")


def active_models(tables: TableMap) -> DataFrame:
    """Return active products with their factory, ordered by model, with one row per model, code and type."""
    factory = factory_code("model_type").alias("factory")
    return sort_rows(
        ledger.product_rows(tables).select("model_code", "model", factory), ["model"]
    )


def monthly_model_stock(
    tables: TableMap, run_date: date, company: str, sites: Collection[str]
) -> DataFrame:
    """Sum the month's booked opening, inbound, outbound and closing quantities per model across ``sites``."""
    stock_balance = ledger.book_rows(tables, Period.month_of(run_date), company, sites)
    return sum_by(
        stock_balance,
        ["ym", "model"],
        ["opening_qty", "in_qty", "out_qty", "closing_qty"],
    )


def assortment_movements(tables: TableMap, run_date: date, company: str) -> DataFrame:
    """Sum the full month's pallet movements by ``PALLET_GROUP``, formatting each timestamp as a date."""
    totals = sum_by(
        ledger.pallet_moves(tables, Period.month_of(run_date), company),
        PALLET_GROUP,
        ["qty"],
    )
    return totals.select(
        format_iso_date("moved_at").alias("move_day"),
        "direction",
        "model",
        "pallet_type",
        "qty",
    )


def stock_entries(
    tables: TableMap,
    period: Period,
    company: str,
    sites: Collection[str],
    grouped: bool = True,
) -> DataFrame:
    """Return the ``(model, day, change)`` entries needed to compute stock for each day in ``period``.

    An entry sums a model's opening balances per month, its pallet movements per timestamp, direction
    and type, or its picks per delivery; ``change`` is null if all of those quantities are null. Callers
    that treat null quantities as 0 can pass ``grouped=False`` to avoid two shuffles.
    """
    period = period.from_month_start()
    openings = ledger.book_rows(tables, period, company, sites).where(
        "model IS NOT NULL"
    )
    pallets = ledger.pallet_moves(tables, period, company).where(
        f"{ledger.IS_INBOUND} OR {ledger.IS_OUTBOUND}"
    )
    if grouped:
        openings = sum_by(openings, ["ym", "model"], ["opening_qty"])
        pallets = sum_by(pallets, PALLET_GROUP, ["qty"])
    entries = [
        openings.select("model", parse_ym("ym"), "opening_qty"),
        pallets.select("model", as_date("moved_at"), expr(ledger.PALLET_CHANGE)),
        ledger.monthly_shipments(tables, period).selectExpr(
            "model", "load_date", "-picked_qty"
        ),
    ]
    return union_all(*(df.toDF("model", "day", "change") for df in entries))


def goods_inventory(
    tables: TableMap, run_date: date, company: str, sites: Collection[str]
) -> DataFrame:
    """Compute on-hand inventory per active product row, or null if any of its entries has a null quantity.

    A model with two codes or types appears twice, each time with its full inventory.
    """
    entries = stock_entries(tables, Period(run_date, run_date), company, sites)
    totals = aggregate(
        entries, ["model"], change=total("change"), unknown=count_if(isnull("change"))
    )
    return _select_inventory_columns(
        skew_join(ledger.product_rows(tables), totals, ["model"])
    )


def daily_goods_inventory(
    tables: TableMap, period: Period, company: str, sites: Collection[str]
) -> DataFrame:
    """Compute :func:`goods_inventory` for every ``stock_date`` in ``period``, reading each source once."""
    month_starts = explode(array(*map(lit, period.month_starts)))
    product_months = ledger.product_rows(tables).select(
        "model", month_starts.alias("month")
    )
    # Add zero entries so every product has an interval starting on the first day of each month.
    zero_entries = product_months.selectExpr("model", "month AS day", "0 AS change")
    daily_changes = aggregate(
        union_all(stock_entries(tables, period, company, sites), zero_entries),
        ["model", "day"],
        change=total("change"),
        unknown=count_if(isnull("change")),
    )
    running_totals = month_to_date_levels(
        daily_changes, ["model"], "day", ["change", "unknown"]
    )
    # A product with a null model matches no interval, so its inventory is zero for the whole month.
    intervals = or_whole_month(
        skew_join(product_months, running_totals, ["model", "month"])
    )
    return _select_inventory_columns(
        each_day(intervals, period, "stock_date"), "stock_date"
    )


def _select_inventory_columns(df: DataFrame, *leading_columns: str) -> DataFrame:
    inventory = when(null_to_zero("unknown") == 0, to_amount(null_to_zero("change")))
    return df.select(
        *leading_columns,
        null_to_empty("model").alias("model"),
        inventory.alias("inventory"),
    )


def with_inventory(
    models: DataFrame,
    tables: TableMap,
    run_date: date,
    company: str,
    sites: Collection[str],
) -> DataFrame:
    """Add an ``inventory`` column for planning, treating null quantities as 0."""
    entries = stock_entries(
        tables, Period(run_date, run_date), company, sites, grouped=False
    )
    return sum_per_model(
        models, entries.withColumnRenamed("change", "inventory"), "inventory"
    )


def factory_inventory_rollup(
    tables: TableMap, run_date: date, company: str, sites: Collection[str]
) -> DataFrame:
    """Roll up inventory by model type and factory, with a grand total, counting each model once."""
    return subtotals(
        with_inventory(ledger.products(tables), tables, run_date, company, sites),
        {"type": ["factory", "model_type"], "factory": ["factory"], "all": []},
        model_count=count("*"),
        negative_count=count_if(col("inventory") < 0),
        inventory=total("inventory"),
    )
