"""Demand forecasts for parts and product models."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expm1,
    expr,
    greatest,
    lit,
    log,
    log1p,
    row_number,
    when,
)

from bincard.codes import DELIVERY_KEY, DETAIL, PART_KEY
from bincard.functions.dates import as_date, weeks_since
from bincard.functions.quantities import AMOUNT_TYPE, ratio, total
from bincard.functions.statistics import sum_squared_deviations_with_zeros
from bincard.operators.aggregates import aggregate, sum_by
from bincard.operators.filters import filter_time_in_period
from bincard.operators.joins import skew_join
from bincard.periods import Period
from bincard.plans import goods_ledger
from bincard.plans.estimates.regression import fit_linear
from bincard.plans.planning.usage import weekly_usage
from bincard.scratch import materialize
from bincard.sources.tables import TableMap

HORIZON_WEEKS = 2
# Number of earlier weekly cutoffs used to build training examples.
NUM_TRAINING_CUTOFFS = 4
# Weight of each week relative to the following week in the exponentially weighted average.
DECAY_FACTOR = 0.8
# Trend metrics within this tolerance of 0 are treated as floating-point noise.
EPSILON = 1e-9


def part_demand_forecast(tables: TableMap, history: Period) -> DataFrame:
    """Forecast each part's usage for the two weeks after the last complete week of ``history``.

    The model is trained on rolling origins: at each earlier weekly cutoff, the preceding weeks provide
    the features and the next two the target. It is fitted on a log scale, so equal relative errors
    cost the same regardless of volume. ``naive_qty`` is a baseline that repeats the last two weeks.
    ``actual_qty`` is the usage booked so far in the forecast weeks, which is excluded from training.
    """
    weeks = history.whole_weeks()
    num_weeks = weeks.length // 7
    training_origins = [
        num_weeks - HORIZON_WEEKS - offset for offset in range(NUM_TRAINING_CUTOFFS)
    ]
    origins = [num_weeks, *(origin for origin in training_origins if origin > 0)]
    usage = materialize(_aggregate_usage_by_origin(tables, weeks.first, origins))

    features = {
        "last_week": log1p("last_week_qty"),
        "last_weeks": log1p("naive_qty"),
        "recent_average": log1p(col("fading_qty") * HORIZON_WEEKS),
        "long_average": log1p(col("past_qty") / col("origin") * HORIZON_WEEKS),
        "usual_week": col("log_sum") / col("origin"),
        "regularity": col("active_weeks") / col("origin"),
        "idle_time": log(col("origin") - col("last_active")),
    }
    train_df = usage.where(col("origin") < num_weeks)
    log_forecast = fit_linear(
        train_df, features, log1p("actual_qty"), otherwise=features["long_average"]
    )
    forecast = greatest(expm1(log_forecast), lit(0.0)).alias("forecast_qty")
    return usage.where(col("origin") == num_weeks).select(
        *PART_KEY, "naive_qty", "actual_qty", forecast
    )


def _aggregate_usage_by_origin(
    tables: TableMap, start_date: date, origins: list[int]
) -> DataFrame:
    """Aggregate each part's usage before and after each ``origin``, a week offset from ``start_date``.

    All sums use decimals, so the results do not depend on row order.
    """
    period = Period(
        start_date, start_date + timedelta(weeks=max(origins) + HORIZON_WEEKS, days=-1)
    )
    weekly = weekly_usage(tables, period)
    before_origin = "week < origin"
    weight = f"(1 - {DECAY_FACTOR}) * pow({DECAY_FACTOR}, origin - 1 - week) / (1 - pow({DECAY_FACTOR}, origin))"
    usage = aggregate(
        weekly.repartition(*PART_KEY).withColumn("origin", explode(lit(origins))),
        [*PART_KEY, "origin"],
        past_qty=total("qty", before_origin),
        fading_qty=total(
            f"CAST(double(qty) * {weight} AS {AMOUNT_TYPE})", before_origin
        ),
        log_sum=total("CAST(log1p(qty) AS decimal(8,4))", before_origin),
        active_weeks=expr(f"count_if({before_origin})"),
        last_active=expr(f"max(week) FILTER (WHERE {before_origin})"),
        last_week_qty=total("qty", "week = origin - 1"),
        naive_qty=total("qty", f"{before_origin} AND week >= origin - {HORIZON_WEEKS}"),
        actual_qty=total("qty", f"week >= origin AND week < origin + {HORIZON_WEEKS}"),
    )
    return usage.where("active_weeks > 0")


def usage_level_shifts(
    tables: TableMap, history: Period, min_weeks: int = 3, min_r_squared: float = 0.75
) -> DataFrame:
    """Detect level shifts in each part's weekly usage, which make full-history averages misleading.

    Every Monday with ``min_weeks`` complete weeks on each side is a candidate change point. The best
    one is reported if the two levels explain at least ``min_r_squared`` of the variance of log usage.
    """
    weeks = history.whole_weeks()
    num_weeks = weeks.length // 7
    if num_weeks < 2 * min_weeks:
        raise ValueError(
            f"{num_weeks} weeks leave no {min_weeks} on either side of a step"
        )
    weekly = (
        weekly_usage(tables, weeks)
        .repartition(*PART_KEY)
        .withColumn("level", log1p("qty"))
    )
    splits = aggregate(
        weekly.withColumn(
            "cut", expr(f"explode(sequence({min_weeks}, {num_weeks - min_weeks}))")
        ),
        [*PART_KEY, "cut"],
        week_qty_before=ratio(total("qty", "week < cut"), "cut"),
        week_qty_after=ratio(total("qty", "week >= cut"), num_weeks - col("cut")),
        step=expr(f"sum(if(week < cut, -level / cut, level / ({num_weeks} - cut)))"),
        scatter=sum_squared_deviations_with_zeros("level", num_weeks),
    )
    r_squared = ratio(
        expr(f"step * step * cut * ({num_weeks} - cut) / {num_weeks}"), "scatter"
    )
    # Round so that floating-point noise does not break ties between change points.
    candidates = splits.withColumn("explained", r_squared).where(
        F.round("explained", 9) >= min_r_squared
    )
    rank_window = Window.partitionBy(*PART_KEY).orderBy(
        F.round("explained", 9).desc(), "cut"
    )
    best_splits = candidates.withColumn("place", row_number().over(rank_window)).where(
        "place = 1"
    )
    shift_date = date_add(lit(weeks.first), col("cut") * 7).alias("shift_date")
    return best_splits.select(
        *PART_KEY, shift_date, "week_qty_before", "week_qty_after", "explained"
    )


def model_shipment_trends(tables: TableMap, period: Period) -> DataFrame:
    """Fit a least-squares trend to each model's weekly shipments and forecast the next week.

    Only the period's complete weeks are used. Weeks without shipments count as 0 but need no rows,
    because they contribute nothing to the sums.
    """
    weeks = period.whole_weeks()
    num_weeks = weeks.length // 7
    picked_lines = goods_ledger.delivery_lines(tables, DETAIL).where(
        "picked_qty > 0 AND model IS NOT NULL"
    )
    shipments = skew_join(
        sum_by(picked_lines, [*DELIVERY_KEY, "model"], ["picked_qty"]),
        filter_time_in_period(
            goods_ledger.first_loads(tables), "first_loaded_at", weeks
        ),
        DELIVERY_KEY,
        "inner",
    )
    week = weeks_since(weeks.first, as_date("first_loaded_at")).alias("week")
    model_stats = aggregate(
        aggregate(shipments, ["model", week], qty=total("picked_qty")),
        ["model"],
        shipped_qty=total("qty"),
        # Doubling the centered week index makes it an integer, which keeps this sum exact.
        moment=total(f"qty * (2 * week - {num_weeks - 1})"),
        scatter=sum_squared_deviations_with_zeros("qty", num_weeks),
        level=(count("*") == num_weeks) & (F.min("qty") == F.max("qty")),
    )

    def predict_qty(week_index: int) -> Column:
        numerator = expr(
            f"shipped_qty * {num_weeks**2 - 1} + moment * {3 * (2 * week_index - num_weeks + 1)}"
        )
        return ratio(numerator, lit(num_weeks * (num_weeks**2 - 1)))

    slope = ratio(col("moment") * 6, lit(num_weeks * (num_weeks**2 - 1)))
    metrics = {
        "slope": slope,
        "intercept": predict_qty(0),
        "r_squared": when(~col("level"), ratio(slope * col("moment") / 2, "scatter")),
        "next_week_qty": greatest(predict_qty(num_weeks), lit(0.0)),
    }
    metric_cols = [
        when(F.abs(value) <= EPSILON, 0.0).otherwise(value).alias(name)
        for name, value in metrics.items()
    ]
    return model_stats.select("model", "shipped_qty", *metric_cols)
