"""Usage volume and variability per part.

Usage is first aggregated per part and day or week, so the size of every array and window partition
below is bounded by the length of the period, regardless of how often a part is issued.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    lead,
    lit,
    size,
    sqrt,
    struct,
)

from bincard.codes import PART_KEY
from bincard.functions.dates import days_since, weeks_since
from bincard.functions.quantities import to_amount, null_to_zero, ratio, total
from bincard.functions.statistics import sum_squared_deviations_with_zeros
from bincard.functions.wide import at_most_zero, square_digits, two_digits
from bincard.operators.aggregates import aggregate
from bincard.operators.cleaning import first_reason
from bincard.operators.running import weight_above
from bincard.periods import Period
from bincard.plans.part_ledger import usage
from bincard.scratch import materialize
from bincard.sources.tables import TableMap

# Exclusive upper bound per class on the cumulative pick share of higher-ranked parts. The rest are class C.
ABC_LIMITS = {"A": Fraction("0.8"), "B": Fraction("0.95")}
# Maximum coefficient of variation per class. The rest are class Z.
XYZ_LIMITS = {"X": Fraction("0.5"), "Y": Fraction(1)}


def daily_usage(tables: TableMap, period: Period) -> DataFrame:
    """Sum ``qty`` used per part and ``day``, a zero-based offset from the start of the period."""
    day = days_since(period.first, "move_date").alias("day")
    return aggregate(usage(tables, period), [*PART_KEY, day], qty=total("qty"))


def weekly_usage(tables: TableMap, period: Period) -> DataFrame:
    """Sum ``qty`` used and count ``picks`` per part and zero-based ``week``."""
    week = weeks_since(period.first, "move_date").alias("week")
    return aggregate(
        usage(tables, period), [*PART_KEY, week], picks=count("*"), qty=total("qty")
    )


def abc_xyz_classes(tables: TableMap, period: Period) -> DataFrame:
    """Classify parts by pick frequency (ABC) and usage variability (XYZ) over whole weeks."""
    whole_weeks = period.whole_weeks()
    num_weeks = whole_weeks.length // 7
    part_stats_df = aggregate(
        weekly_usage(tables, whole_weeks).withColumns(
            dict(zip(["low", "high"], two_digits("qty")))
        ),
        PART_KEY,
        picks=F.sum("picks"),
        variation=sqrt(sum_squared_deviations_with_zeros("qty", num_weeks) * num_weeks)
        / F.sum("qty"),
        low=F.sum("low"),
        high=F.sum("high"),
        squares=array(*map(F.sum, square_digits(col("low"), col("high")))),
    )
    abc_rules = {
        label: col("weight_above") * limit.denominator
        < col("weight_total") * limit.numerator
        for label, limit in ABC_LIMITS.items()
    }
    xyz_rules = {
        label: _variation_within_limit(limit, num_weeks)
        for label, limit in XYZ_LIMITS.items()
    }
    return weight_above(materialize(part_stats_df), "picks", "picks").select(
        *PART_KEY,
        "picks",
        ratio("weight_above", "weight_total").alias("share_above"),
        first_reason(abc_rules | {"C": lit(True)}).alias("abc"),
        "variation",
        first_reason(xyz_rules | {"Z": lit(True)}).alias("xyz"),
    )


def _variation_within_limit(limit: Fraction, num_weeks: int) -> Column:
    """Check whether the coefficient of variation is at most ``limit``.

    Uses exact integer arithmetic at any magnitude, so rounding cannot misclassify a part on the boundary.
    """
    bound = 1 + limit**2
    return at_most_zero(
        [
            col("squares")[index] * (num_weeks * bound.denominator)
            - squared_total_digit * bound.numerator
            for index, squared_total_digit in enumerate(
                square_digits(col("low"), col("high"))
            )
        ]
    )


def safety_stock_levels(
    tables: TableMap,
    period: Period,
    window_days: int = 7,
    service_level: Fraction = Fraction("0.95"),
) -> DataFrame:
    """Compute the reorder level that covers usage in ``service_level`` of all rolling ``window_days`` windows.

    A day's usage enters the rolling sum at one window and leaves it at another. The sum is constant
    between these change points, so only those are computed, each weighted by the number of windows it spans.
    """
    num_windows = period.length - window_days + 1
    if num_windows < 1:
        raise ValueError(f"{period.length} days hold no window of {window_days} days")
    entry_sql = f"greatest(day - {window_days - 1}, 0), qty"
    exit_sql = f"least(day + 1, {num_windows}), -qty"
    daily_df = daily_usage(tables, period).repartition(*PART_KEY)
    deltas_df = daily_df.selectExpr(
        *PART_KEY, f"stack(2, {entry_sql}, {exit_sql}) AS (start, step)"
    )

    start_window = Window.partitionBy(*PART_KEY).orderBy("start")
    rolling_sums_df = deltas_df.select(
        *PART_KEY,
        to_amount(F.sum("step").over(start_window)).alias("qty"),
        (lead("start").over(start_window) - col("start")).alias("windows"),
    )
    cumulative_windows = F.sum("windows").over(
        Window.partitionBy(*PART_KEY).orderBy(desc("qty"))
    )
    ranked_df = rolling_sums_df.where("windows > 0 AND qty > 0").withColumn(
        "from_top", cumulative_windows
    )
    max_stockout_windows = num_windows - math.ceil(num_windows * service_level)
    levels_df = aggregate(
        ranked_df,
        PART_KEY,
        all_windows=total("qty * windows"),
        peak_week_qty=F.max("qty"),
        reorder_level=null_to_zero(
            expr(f"max(qty) FILTER (WHERE from_top > {max_stockout_windows})")
        ),
    )
    return levels_df.selectExpr(
        *PART_KEY,
        f"double(all_windows) / {num_windows} AS mean_week_qty",
        "peak_week_qty",
        "reorder_level",
        f"double(greatest(reorder_level * {num_windows} - all_windows, 0)) / {num_windows} AS safety_qty",
    )


def intermittent_demand_rates(
    tables: TableMap, period: Period, alpha: float = 0.1
) -> DataFrame:
    """Estimate daily demand with Croston's method, smoothing demand sizes and intervals separately."""
    issue_sql = "struct(day + 1 AS day, double(qty) AS size, double(day + 1) AS gap)"
    history_df = aggregate(
        daily_usage(tables, period),
        PART_KEY,
        issues=expr(f"sort_array(collect_list({issue_sql}))"),
    )

    def smooth(acc: Column, issue: Column) -> Column:
        return struct(
            issue["day"].alias("day"),
            ((1 - alpha) * acc["size"] + alpha * issue["size"]).alias("size"),
            ((1 - alpha) * acc["gap"] + alpha * (issue["day"] - acc["day"])).alias(
                "gap"
            ),
        )

    smoothed = F.aggregate(
        F.slice("issues", 2, size("issues")), col("issues")[0], smooth
    )
    return history_df.withColumn("final", smoothed).selectExpr(
        *PART_KEY,
        "size(issues) AS demand_days",
        "final.size AS smoothed_size",
        "final.gap AS smoothed_gap",
        "final.size / final.gap AS daily_rate",
    )
