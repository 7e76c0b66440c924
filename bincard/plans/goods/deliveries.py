"""Delivery service levels, open demand and stock allocation."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from bincard.codes import DELIVERY_KEY, ITEM
from bincard.functions.dates import as_date, timestamp_ntz_literal, week_start
from bincard.functions.quantities import to_amount, ratio, total
from bincard.operators.aggregates import aggregate
from bincard.operators.allocation import reserve_in_order
from bincard.operators.filters import filter_as_of, filter_time_in_run_month
from bincard.operators.joins import attach_movements, skew_join, sum_per_model
from bincard.periods import Period
from bincard.plans import goods_ledger as ledger
from bincard.plans.goods.stock import with_inventory
from bincard.sources.tables import TableMap


def delivery_service_levels(tables: TableMap, company: str) -> DataFrame:
    """Compute on-time and in-full (OTIF) delivery counts and the fill rate per due week and channel."""
    qty_columns = {
        "ordered_qty": "qty",
        "allocated_qty": "allocated_qty",
        "picked_qty": "picked_qty",
    }
    line_totals = aggregate(
        ledger.delivery_lines(tables, ITEM),
        DELIVERY_KEY,
        complete=expr("bool_and(coalesce(picked_qty, 0) >= coalesce(qty, 0))"),
        **{name: total(column) for name, column in qty_columns.items()},
    )
    deliveries = (
        ledger.due_deliveries(tables, company)
        .join(ledger.first_loads(tables), list(DELIVERY_KEY), "left")
        .join(line_totals, list(DELIVERY_KEY), "left")
    )
    channel = when(ledger.is_export(), "export").otherwise("other")
    weekly_metrics = aggregate(
        deliveries,
        [week_start("due_at").alias("week_start"), channel.alias("channel")],
        deliveries=count("*"),
        on_time=expr(f"count_if({ledger.IS_ON_TIME})"),
        in_full=count_if("complete"),
        on_time_in_full=expr(f"count_if(complete AND {ledger.IS_ON_TIME})"),
        **{name: total(name) for name in qty_columns},
    )
    return weekly_metrics.withColumn("fill_rate", ratio("picked_qty", "ordered_qty"))


def open_demand(tables: TableMap, run_date: date, company: str) -> DataFrame:
    """Sum ``demand_qty`` for open deliveries per model and ``due_date``.

    A delivery is open if it is due in the run month or later and has no loading event as of the run date.
    """
    deliveries = ledger.due_deliveries(tables, company).where(
        col("due_at") >= timestamp_ntz_literal(run_date.replace(day=1))
    )
    started_deliveries = filter_as_of(
        ledger.first_loads(tables), "first_loaded_at", run_date
    )
    open_deliveries = deliveries.join(
        started_deliveries, list(DELIVERY_KEY), "left_anti"
    )
    demand = skew_join(ledger.demands(tables), open_deliveries, DELIVERY_KEY, "inner")
    return aggregate(
        demand,
        ["model", as_date("due_at").alias("due_date")],
        demand_qty=total("demand_qty"),
    )


def available_to_promise(
    tables: TableMap, run_date: date, company: str, sites: Collection[str]
) -> DataFrame:
    """Compute each active model's available-to-promise quantity: inventory minus open demand, floored at 0."""
    committed = aggregate(
        open_demand(tables, run_date, company),
        ["model"],
        due_qty=total("demand_qty", f"due_date <= DATE '{run_date}'"),
        upcoming_qty=total("demand_qty", f"due_date > DATE '{run_date}'"),
    )
    inventory = with_inventory(
        ledger.products(tables).select("model"), tables, run_date, company, sites
    )
    available_qty = to_amount(expr("greatest(inventory - due_qty - upcoming_qty, 0)"))
    return attach_movements(inventory, committed, ["model"]).withColumn(
        "available_qty", available_qty
    )


def goods_shortage_warnings(
    tables: TableMap, run_date: date, company: str, sites: Collection[str]
) -> DataFrame:
    """Return models whose open demand exceeds inventory, with the first due date that has a shortage."""
    daily_demand = open_demand(tables, run_date, company)
    cumulative_demand = F.sum("demand_qty").over(
        Window.partitionBy("model").orderBy("due_date")
    )
    coverage = with_inventory(
        daily_demand, tables, run_date, company, sites
    ).withColumn("demand_so_far", cumulative_demand)
    model_totals = aggregate(
        coverage,
        ["model", "inventory"],
        open_qty=total("demand_qty"),
        first_short_date=expr("min(due_date) FILTER (WHERE demand_so_far > inventory)"),
    )
    shortages = model_totals.withColumn(
        "short_qty", to_amount(expr("open_qty - inventory"))
    ).where("short_qty > 0")
    return shortages.select(
        "model", "inventory", "open_qty", "short_qty", "first_short_date"
    )


def allocate_stock_to_orders(
    tables: TableMap, run_date: date, company: str, sites: Collection[str]
) -> DataFrame:
    """Allocate each model's opening stock to the month's deliveries, ordered by due time.

    Allocation is all-or-nothing. If a demand cannot be filled, later and smaller ones may still be.
    """
    deliveries = filter_time_in_run_month(
        ledger.due_deliveries(tables, company), "due_at", run_date
    )
    demand = skew_join(ledger.demands(tables), deliveries, DELIVERY_KEY, "inner")
    stock_balance = ledger.book_rows(tables, Period.month_of(run_date), company, sites)
    demand_with_stock = sum_per_model(
        demand, stock_balance.withColumnRenamed("opening_qty", "stock_qty"), "stock_qty"
    )
    allocations = reserve_in_order(
        demand_with_stock, "model", ["due_at", *DELIVERY_KEY]
    )
    return allocations.select(
        *DELIVERY_KEY, "model", "due_at", "demand_qty", "reserved", "left_qty"
    )
