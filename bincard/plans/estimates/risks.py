"""Logistic regression models for part stockout risk and late loading risk."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    ifnull,
    lit,
    log,
    log1p,
    try_divide,
)

from bincard.codes import DELIVERY_KEY, ITEM, PART_KEY, STOCK_LEDGERS
from bincard.functions.dates import as_date
from bincard.functions.quantities import null_to_zero, total
from bincard.operators.aggregates import aggregate
from bincard.operators.filters import filter_as_of
from bincard.periods import Period
from bincard.plans import goods_ledger, part_ledger
from bincard.plans.estimates.regression import fit_logistic
from bincard.scratch import materialize
from bincard.sources.tables import TableMap

HORIZON_DAYS = 14
# Number of historical cutoff dates, one week apart, used to build the training set.
NUM_TRAINING_CUTOFFS = 5


def stockout_risk(tables: TableMap, history: Period) -> DataFrame:
    """Predict the ``risk`` of a negative balance within two weeks for parts in stock when ``history`` ends.

    The model is trained on earlier cutoffs whose two-week horizon falls entirely within ``history``.
    The returned ``went_short`` is the outcome booked after ``history`` and is not used for training.
    """
    training_cutoffs = [
        history.last - timedelta(HORIZON_DAYS + 7 * i)
        for i in range(NUM_TRAINING_CUTOFFS)
    ]
    cutoffs = [history.last, *(day for day in training_cutoffs if day >= history.first)]
    balance_features = _build_balance_features(tables, history, cutoffs)
    movement_features = _build_movement_features(tables, history, cutoffs)
    samples = materialize(
        balance_features.join(movement_features, [*PART_KEY, "cutoff"], "left")
    )

    horizon_scale = HORIZON_DAYS / (datediff("cutoff", lit(history.first)) + 1)
    demand = null_to_zero("issued_qty") * horizon_scale
    supply = null_to_zero("received_qty") * horizon_scale
    demand_ratio = demand / (demand + col("balance"))
    features = {
        "strain": demand_ratio,
        "log_strain": log(demand_ratio + 0.01),
        "shock": null_to_zero("peak_qty") / (null_to_zero("peak_qty") + col("balance")),
        "resupply": ifnull(try_divide(supply, supply + demand), lit(0.5)),
        "issue_weeks": log1p(null_to_zero("issue_weeks") * horizon_scale),
        "receipt_weeks": log1p(null_to_zero("receipt_weeks") * horizon_scale),
        "short_days": log1p(col("short_days") * horizon_scale),
        "ever_short": (col("short_days") > 0).cast("double"),
    }
    risk = fit_logistic(
        samples.where(col("cutoff") < history.last), features, col("went_short")
    )
    in_stock = samples.where(col("cutoff") == history.last)
    return in_stock.select(*PART_KEY, "balance", "went_short", risk.alias("risk"))


def _build_balance_features(
    tables: TableMap, history: Period, cutoffs: list[date]
) -> DataFrame:
    """Compute the balance, negative-balance days to date and stockout label per in-stock part and ``cutoff``."""
    extended_period = Period(history.first, history.last + timedelta(HORIZON_DAYS))
    intervals = part_ledger.balance_intervals(tables, extended_period)
    days_through_cutoff = (
        "greatest(datediff(least(valid_to, cutoff + 1), valid_from), 0)"
    )
    overlaps_horizon = (
        f"valid_to > cutoff + 1 AND valid_from <= cutoff + {HORIZON_DAYS}"
    )
    balance_features = aggregate(
        intervals.withColumn("cutoff", explode(lit(cutoffs))),
        [*PART_KEY, "cutoff"],
        went_short=expr(f"bool_or(balance < 0 AND {overlaps_horizon})"),
        short_days=expr(f"sum(if(balance < 0, {days_through_cutoff}, 0))"),
        balance=total("balance", "valid_from <= cutoff AND cutoff < valid_to"),
    )
    return balance_features.where("balance > 0")


def _build_movement_features(
    tables: TableMap, history: Period, cutoffs: list[date]
) -> DataFrame:
    """Aggregate each part's receipt and issue quantities and active weeks up to each ``cutoff``."""
    movements = part_ledger.dated_movements(tables, history, STOCK_LEDGERS).where(
        "qty > 0"
    )
    # Cutoffs are whole weeks apart, so weekly buckets ending on the same weekday never span a cutoff.
    week_end = expr(
        f"move_date + datediff(DATE '{history.last}', move_date) % 7"
    ).alias("week_end")
    weekly = aggregate(
        movements, [*PART_KEY, "ledger", week_end], qty=total("qty")
    ).repartition(*PART_KEY)
    return aggregate(
        weekly.withColumn("cutoff", explode(lit(cutoffs))).where("week_end <= cutoff"),
        [*PART_KEY, "cutoff"],
        issued_qty=total("qty", part_ledger.IS_ISSUE),
        received_qty=total("qty", part_ledger.IS_RECEIPT),
        peak_qty=expr(f"max(qty) FILTER (WHERE {part_ledger.IS_ISSUE})"),
        issue_weeks=expr(f"count_if({part_ledger.IS_ISSUE})"),
        receipt_weeks=expr(f"count_if({part_ledger.IS_RECEIPT})"),
    )


def late_loading_risk(tables: TableMap, run_date: date, company: str) -> DataFrame:
    """Predict the ``risk`` that each delivery due in the run month is not loaded by its due date.

    The model is trained on deliveries due in earlier months, using only features known at order
    time: the channel, the due date and the order lines. ``was_late`` is the observed outcome.
    """
    month = Period.month_of(run_date)
    order_totals = aggregate(
        goods_ledger.delivery_lines(tables, ITEM),
        DELIVERY_KEY,
        line_count=count("*"),
        qty=total("qty", "qty > 0"),
    )
    deliveries = materialize(
        filter_as_of(goods_ledger.due_deliveries(tables, company), "due_at", month.last)
        .join(goods_ledger.first_loads(tables), list(DELIVERY_KEY), "left")
        .join(order_totals, list(DELIVERY_KEY), "left")
        .withColumns(
            {"due_date": as_date("due_at"), "was_late": ~expr(goods_ledger.IS_ON_TIME)}
        )
    )
    features = {
        "export": goods_ledger.is_export().cast("double"),
        "lines": log(greatest("line_count", lit(1))),
        "units": log1p(null_to_zero("qty")),
        **{
            f"weekday_{day}": expr(f"double(weekday(due_date) = {day})")
            for day in range(1, 7)
        },
    }
    risk = fit_logistic(
        deliveries.where(col("due_date") < month.first), features, col("was_late")
    )
    due_this_month = deliveries.where(col("due_date") >= month.first)
    return due_this_month.select(
        *DELIVERY_KEY, "due_date", "was_late", risk.alias("risk")
    )
