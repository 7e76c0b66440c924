"""Base views of the finished-goods tables, shared by all goods plans. String columns are trimmed."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bincard import codes
from bincard.codes import DELIVERY_KEY
from bincard.functions.dates import as_date, month_of
from bincard.functions.labels import factory_code
from bincard.operators.aggregates import aggregate, distinct_rows, sum_by
from bincard.operators.cleaning import normalize_keys
from bincard.operators.filters import (
    MATCH_ALL,
    filter_time_in_period,
    filter_ym_in_period,
    filter_by_codes,
    filter_by_key_patterns,
)
from bincard.operators.joins import skew_join
from bincard.periods import Period
from bincard.sources.tables import TableMap

# SQL predicates on trimmed rows.
IS_DELIVERY = "invoice_no IS NOT NULL AND order_no IS NOT NULL"
IS_INBOUND = f"direction = '{codes.INBOUND}'"
IS_OUTBOUND = f"direction = '{codes.OUTBOUND}'"
IS_ON_TIME = "(CAST(first_loaded_at AS date) <= CAST(due_at AS date)) IS TRUE"

# Signed change in a model's stock from a pallet movement; null unless inbound or outbound.
PALLET_CHANGE = f"CASE WHEN {IS_INBOUND} THEN qty WHEN {IS_OUTBOUND} THEN -qty END"


def product_rows(tables: TableMap) -> DataFrame:
    """Return the distinct ``(model_code, model, model_type)`` rows of active products; a model can have several."""
    return distinct_rows(
        _active_products(tables), ["model_code", "model", "model_type"]
    )


def products(tables: TableMap) -> DataFrame:
    """Return one row per active, non-null model, with its minimum ``model_type`` and that type's ``factory``."""
    valid_products = _active_products(tables).where("model IS NOT NULL")
    deduplicated = aggregate(valid_products, ["model"], model_type=F.min("model_type"))
    return deduplicated.withColumn("factory", factory_code("model_type"))


def _active_products(tables: TableMap) -> DataFrame:
    df = filter_by_codes(
        tables["models"],
        {"status": [codes.ACTIVE]},
        {"model_type": codes.NON_PRODUCT_TYPES},
    )
    return normalize_keys(df.where(factory_code("model_type").isNotNull()))


def book_rows(
    tables: TableMap, period: Period, company: str, sites: Collection[str]
) -> DataFrame:
    """Return the warehouse system's monthly stock balances for the company's stock sites."""
    df = filter_by_codes(tables["stock_balance"], {"company": [company], "site": sites})
    return normalize_keys(filter_ym_in_period(df, period))


def pallet_moves(tables: TableMap, period: Period, company: str) -> DataFrame:
    """Return the company's assortment rows that have a model and a pallet number, in any direction."""
    df = filter_time_in_period(
        filter_by_codes(tables["assortments"], {"company": [company]}),
        "moved_at",
        period,
    )
    return normalize_keys(
        filter_by_key_patterns(df, {"model": MATCH_ALL, "pallet_no": MATCH_ALL})
    )


def delivery_lines(tables: TableMap, *books: str) -> DataFrame:
    """Return the lines in the given books that have a non-null delivery key."""
    return normalize_keys(
        filter_by_codes(tables["delivery_lines"], {"book": books}).where(IS_DELIVERY)
    )


def picks(tables: TableMap) -> DataFrame:
    """Sum the picking records' ``picked_qty`` per delivery and model; null if all values are null."""
    return sum_by(
        delivery_lines(tables, codes.DETAIL), [*DELIVERY_KEY, "model"], ["picked_qty"]
    )


def demands(tables: TableMap) -> DataFrame:
    """Sum positive ordered quantities as ``demand_qty`` per delivery and non-null model."""
    order_lines = delivery_lines(tables, codes.ITEM).where(
        "qty > 0 AND model IS NOT NULL"
    )
    return sum_by(order_lines, [*DELIVERY_KEY, "model"], ["qty"]).withColumnRenamed(
        "qty", "demand_qty"
    )


def loads(tables: TableMap, period: Period | None = None) -> DataFrame:
    """Return the loading events that have a delivery key and a timestamp."""
    df = tables["delivery_loads"].where(f"{IS_DELIVERY} AND loaded_at IS NOT NULL")
    return normalize_keys(
        filter_time_in_period(df, "loaded_at", period) if period else df
    )


def first_loads(tables: TableMap) -> DataFrame:
    """Return the earliest load time of each loaded delivery as ``first_loaded_at``."""
    return aggregate(loads(tables), DELIVERY_KEY, first_loaded_at=F.min("loaded_at"))


def due_times(tables: TableMap, company: str) -> DataFrame:
    """Return the delivery key and delivery time (``due_at``) of the company's headers that have both."""
    headers = filter_by_codes(tables["delivery_headers"], {"company": [company]})
    valid_headers = headers.where(f"{IS_DELIVERY} AND delivery_at IS NOT NULL")
    return normalize_keys(valid_headers).selectExpr(
        *DELIVERY_KEY, "delivery_at AS due_at"
    )


def due_deliveries(tables: TableMap, company: str) -> DataFrame:
    """Deduplicate the company's headers by delivery key, keeping the earliest ``due_at``."""
    return aggregate(due_times(tables, company), DELIVERY_KEY, due_at=F.min("due_at"))


def monthly_shipments(tables: TableMap, period: Period | None = None) -> DataFrame:
    """Return each delivery's picks, repeated for every ``month`` in which it has a loading event.

    ``load_date`` is the first load date in that month. To match the monthly stock balances, a
    delivery loaded across a month boundary is deducted from stock twice.
    """
    keys = [*DELIVERY_KEY, month_of("loaded_at").alias("month")]
    monthly_loads = aggregate(
        loads(tables, period), keys, load_date=as_date(F.min("loaded_at"))
    )
    return skew_join(
        picks(tables).where("model IS NOT NULL"), monthly_loads, DELIVERY_KEY, "inner"
    )


def completed_transfers(tables: TableMap) -> DataFrame:
    """Return the transfers that were sent and received. Strings nested in their lines are not trimmed."""
    return normalize_keys(
        filter_by_codes(tables["transfers"], codes.COMPLETED_TRANSFER)
    )


def is_export(prefix: str = codes.EXPORT_PREFIX) -> Column:
    return col("invoice_no").startswith(prefix)
