"""Sales and shipment aggregations for finished goods."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from bincard.codes import DELIVERY_KEY, DOMESTIC_SALE_FLAGS, EXPORT_SALE_FLAGS, ITEM
from bincard.functions.dates import format_ym, format_ymd
from bincard.functions.quantities import ratio, total
from bincard.operators.aggregates import (
    aggregate,
    distinct_rows,
    sum_by,
    sum_by_day,
    union_all,
)
from bincard.operators.cleaning import normalize_keys
from bincard.operators.filters import (
    filter_export_invoices,
    filter_time_in_run_month,
    filter_by_codes,
)
from bincard.operators.joins import attach_delivery_header, skew_join
from bincard.plans import goods_ledger as ledger
from bincard.scratch import materialize
from bincard.sources.tables import TableMap


def first_load_dates(loads: DataFrame, run_date: date) -> DataFrame:
    """Return each delivery's first load date within the run month as ``load_ymd``.

    Loads in other months are ignored, so a delivery whose loading spans two months counts in both.
    """
    month_loads = normalize_keys(filter_time_in_run_month(loads, "loaded_at", run_date))
    return aggregate(month_loads, DELIVERY_KEY, load_ymd=format_ymd(F.min("loaded_at")))


def shipped_sales(tables: TableMap, run_date: date) -> DataFrame:
    """Return the picked quantity per model for every delivery loaded in the month, across all companies."""
    loaded = first_load_dates(tables["delivery_loads"], run_date)
    # Unlike a left join, an inner join lets Spark split a skewed delivery's lines across tasks.
    shipped = materialize(
        skew_join(loaded, ledger.picks(tables), DELIVERY_KEY, "inner")
    )
    unpicked = loaded.join(
        distinct_rows(shipped, DELIVERY_KEY), list(DELIVERY_KEY), "left_anti"
    )
    return union_all(shipped, unpicked)


def export_sales(tables: TableMap, run_date: date, company: str) -> DataFrame:
    """Sum confirmed export picks due and last updated in the month, per invoice, header update date and model."""
    items = filter_by_codes(
        tables["delivery_lines"], {"book": [ITEM], **EXPORT_SALE_FLAGS}
    )
    items = normalize_keys(
        filter_export_invoices(filter_time_in_run_month(items, "updated_at", run_date))
    )
    headers = filter_export_invoices(tables["delivery_headers"])
    sales = _aggregate_lines_per_header(
        items, headers, ["model"], ["picked_qty"], company, run_date
    )
    daily_sales = sum_by_day(
        sales,
        "updated_date",
        ["invoice_no", "model"],
        ["picked_qty"],
        day="updated_ymd",
    )
    return daily_sales.select("invoice_no", "updated_ymd", "model", "picked_qty")


def domestic_sales(tables: TableMap, run_date: date, company: str) -> DataFrame:
    """Sum the month's confirmed order lines per due date, model and pallet type. Exports are not excluded."""
    keys = ["model", "pallet_type"]
    measures = ["qty", "allocated_qty", "picked_qty"]
    items = normalize_keys(
        filter_by_codes(
            tables["delivery_lines"], {"book": [ITEM], **DOMESTIC_SALE_FLAGS}
        )
    )
    sales = _aggregate_lines_per_header(
        items, tables["delivery_headers"], keys, measures, company, run_date
    )
    return sum_by_day(sales, "delivery_date", keys, measures, day="delivery_ymd")


def _aggregate_lines_per_header(
    items: DataFrame,
    headers: DataFrame,
    keys: list[str],
    measures: list[str],
    company: str,
    run_date: date,
) -> DataFrame:
    """Sum lines per delivery and ``keys``, multiplied by the number of matching headers due in the month."""
    totals = sum_by(items, [*DELIVERY_KEY, *keys], measures)
    joined = attach_delivery_header(totals, headers, company, run_date)
    return joined.withColumns({name: expr(f"{name} * headers") for name in measures})


def top_models_per_factory(tables: TableMap, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` active models by shipped quantity per factory and month, with their shipment share."""
    shipped = aggregate(
        ledger.monthly_shipments(tables),
        ["model", "month"],
        shipped_qty=total("picked_qty"),
    )
    model_totals = shipped.where("shipped_qty > 0").join(
        ledger.products(tables), "model"
    )
    group_keys = ["month", "factory"]
    # Using this window only for the top-N filter lets Spark apply the limit per partition before the shuffle.
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("shipped_qty"), "model")
    )
    top_models = model_totals.withColumn("place", rank).where(col("place") <= top_n)
    return top_models.join(
        aggregate(model_totals, group_keys, factory_qty=total("shipped_qty")),
        group_keys,
    ).select(
        format_ym("month").alias("ym"),
        "factory",
        "place",
        "model",
        "shipped_qty",
        ratio("shipped_qty", "factory_qty").alias("factory_share"),
    )
