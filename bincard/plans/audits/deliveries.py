"""Audits of deliveries that are miscounted in finished-goods stock."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, isnull, when

from bincard.codes import DELIVERY_KEY, DETAIL, ITEM
from bincard.functions.dates import month_of
from bincard.functions.quantities import to_amount, null_to_zero, total_or_null
from bincard.operators.aggregates import aggregate, sum_by
from bincard.operators.joins import split_by_existence
from bincard.plans import goods_ledger as ledger
from bincard.sources.tables import TableMap


def cross_month_deliveries(tables: TableMap) -> DataFrame:
    """Return deliveries loaded in more than one month, with the quantity over-deducted as a result."""
    load_spans = aggregate(
        ledger.loads(tables),
        DELIVERY_KEY,
        month_count=count_distinct(month_of("loaded_at")).cast("int"),
        first_loaded_at=F.min("loaded_at"),
        last_loaded_at=F.max("loaded_at"),
    )
    picked_totals = sum_by(
        ledger.delivery_lines(tables, DETAIL), DELIVERY_KEY, ["picked_qty"]
    )
    return (
        load_spans.where("month_count > 1")
        .join(picked_totals, list(DELIVERY_KEY), "left")
        .withColumn("picked_qty", null_to_zero("picked_qty"))
        .withColumn(
            "overcounted_qty", to_amount(expr("picked_qty * (month_count - 1)"))
        )
    )


def delivery_pick_mismatches(tables: TableMap) -> DataFrame:
    """Return picked quantity mismatches between order lines and picking records, per loaded delivery and model."""
    picked_totals = aggregate(
        ledger.delivery_lines(tables, ITEM, DETAIL),
        [*DELIVERY_KEY, "model"],
        item_qty=total_or_null("coalesce(picked_qty, 0)", f"book = '{ITEM}'"),
        detail_qty=total_or_null("coalesce(picked_qty, 0)", f"book = '{DETAIL}'"),
    )
    mismatches = picked_totals.where("item_qty IS DISTINCT FROM detail_qty")
    loaded, _ = split_by_existence(mismatches, ledger.loads(tables), DELIVERY_KEY)
    finding = when(isnull("detail_qty"), "item_only").when(
        isnull("item_qty"), "detail_only"
    )
    return loaded.withColumn("finding", finding.otherwise("differs"))
