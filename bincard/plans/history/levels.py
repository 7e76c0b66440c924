"""Daily stock levels, computed from validity intervals without expanding to one row per day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, max_by, struct, when

from bincard.codes import PART_KEY
from bincard.functions.dates import format_ym
from bincard.functions.quantities import ratio
from bincard.operators.aggregates import aggregate
from bincard.operators.timeline import merge_runs, number_runs
from bincard.periods import Period
from bincard.plans.part_ledger import INTERVAL_ORDER, balance_intervals
from bincard.sources.tables import TableMap


def stock_level_history(tables: TableMap, period: Period) -> DataFrame:
    """Return each part's balance as validity intervals that end only when it changes or becomes unknown."""
    return merge_runs(
        balance_intervals(tables, period), PART_KEY, INTERVAL_ORDER, "balance"
    )


def negative_stock_spells(tables: TableMap, period: Period) -> DataFrame:
    """Find each part's runs of consecutive days with negative book stock, and the minimum balance of each."""
    negative_runs = aggregate(
        number_runs(
            balance_intervals(tables, period).where("balance < 0"),
            PART_KEY,
            INTERVAL_ORDER,
        ),
        [*PART_KEY, "run"],
        first_date=F.min("valid_from"),
        last_date=date_sub(F.max("valid_to"), 1),
        day_count=datediff(F.max("valid_to"), F.min("valid_from")),
        lowest_balance=F.min("balance"),
        lowest_date=F.min(struct("balance", "valid_from"))["valid_from"],
        ongoing=F.max("valid_to") == period.stop,
    )
    return negative_runs.drop("run")


def inventory_turnover(tables: TableMap, period: Period) -> DataFrame:
    """Compute each part's monthly turnover: issued quantity divided by average daily balance."""
    interval_days = datediff("valid_to", "valid_from")
    monthly_stats = aggregate(
        balance_intervals(tables, period.from_month_start()),
        [col("month").alias("ym"), *PART_KEY],
        issued_qty=max_by("issued_qty", "valid_from"),
        mean_balance=ratio(F.sum(col("balance") * interval_days), F.sum(interval_days)),
        min_balance=F.min("balance"),
        max_balance=F.max("balance"),
    )
    turnover = when(col("mean_balance") > 0, ratio("issued_qty", "mean_balance"))
    return monthly_stats.withColumns({"ym": format_ym("ym"), "turnover": turnover})
