"""Audits of effective-dated master data. Dates are compared as strings, and ``end_ymd`` is exclusive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead

from bincard.functions.quantities import to_amount, total
from bincard.operators.aggregates import aggregate
from bincard.operators.cleaning import first_reason
from bincard.operators.joins import usable_versions
from bincard.operators.running import add_running_aggregates
from bincard.plans.parts.vendors import BUYING_KEY, usable_shares
from bincard.sources.tables import TableMap

FULL_COVERAGE = 100


def unit_version_conflicts(tables: TableMap) -> DataFrame:
    """Return unit validity periods that overlap or repeat (duplicating stock rows), or that follow a gap."""
    versions = usable_versions(tables["part_units"]).where(
        "part_no IS NOT NULL AND start_ymd < end_ymd"
    )
    periods = aggregate(
        versions, ["part_no", "start_ymd", "end_ymd"], versions=count("*")
    )
    with_coverage = add_running_aggregates(
        periods,
        ["part_no"],
        blocks=["start_ymd"],
        order=["start_ymd", "end_ymd"],
        inclusive=False,
        covered_to=(F.max, "end_ymd"),
    )
    finding = first_reason(
        {
            "overlap": expr("start_ymd < covered_to"),
            "gap": expr("start_ymd > covered_to"),
            "repeat": expr("versions > 1"),
        }
    )
    return with_coverage.withColumn("finding", finding).where("finding IS NOT NULL")


def supplier_share_coverage(tables: TableMap) -> DataFrame:
    """Return the date intervals in which a part's vendor shares do not sum to 100 percent.

    Uses a sweep line over the share start and end dates. This bounds each window partition by the
    number of distinct dates and avoids a range join between shares and intervals.
    """
    shares = (
        usable_shares(tables["supplier_shares"])
        .dropna(subset=BUYING_KEY)
        .where("start_ymd < end_ymd")
    )
    events = shares.selectExpr(
        "*", "stack(2, start_ymd, 1, end_ymd, -1) AS (cut, step)"
    )
    vendor_deltas = aggregate(
        events,
        [*BUYING_KEY, "vendor_code", "cut"],
        step=F.sum("step"),
        ratio=total("ratio * step"),
    )

    # A vendor can have overlapping shares and is counted once while any of them is active.
    open_shares = F.sum("step").over(
        Window.partitionBy(*BUYING_KEY, "vendor_code").orderBy("cut")
    )
    boundary_deltas = aggregate(
        vendor_deltas.withColumn("open_shares", open_shares),
        [*BUYING_KEY, "cut"],
        ratio=total("ratio"),
        vendors=expr("sum(int(open_shares > 0) - int(open_shares - step > 0))"),
    )
    date_window = Window.partitionBy(*BUYING_KEY).orderBy("cut")
    intervals = boundary_deltas.select(
        *BUYING_KEY,
        col("cut").alias("from_ymd"),
        lead("cut").over(date_window).alias("to_ymd"),
        to_amount(F.sum("ratio").over(date_window)).alias("total_ratio"),
        F.sum("vendors").over(date_window).alias("vendor_count"),
    )
    return intervals.where(f"to_ymd IS NOT NULL AND total_ratio <> {FULL_COVERAGE}")
