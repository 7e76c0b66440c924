"""Replenishment planning: low stock, idle stock and order proposals."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    greatest,
    ifnull,
    isnull,
    lag,
    lit,
    when,
)

from bincard.codes import DEAD_STOCK, OBSOLETE, PART_KEY, RECEIPT
from bincard.functions.quantities import (
    to_amount,
    null_to_zero,
    ratio,
    to_scaled_integer,
    total,
)
from bincard.operators.aggregates import aggregate, distinct_rows, sum_by
from bincard.operators.cleaning import normalize_keys
from bincard.operators.filters import filter_by_codes
from bincard.operators.joins import skew_join
from bincard.periods import Period
from bincard.plans import part_ledger as ledger
from bincard.plans.parts.vendors import BUYING_KEY, shares_on
from bincard.sources.tables import TableMap

RATE_DAYS = 28


def _stock_and_issues(
    tables: TableMap, run_date: date, lookback_days: int
) -> DataFrame:
    """Return each part's balance and its net issues (``issued``) over the last ``lookback_days``."""
    lookback = Period.ending(run_date, lookback_days)
    issued = total("qty", f"{ledger.IS_ISSUE} AND {ledger.booked_within(lookback)}")
    stock_df = ledger.stock_as_of(tables, run_date, since=lookback.first, issued=issued)
    return stock_df.withColumn("issued", null_to_zero("issued"))


def _parts_in_use(tables: TableMap, run_date: date) -> DataFrame:
    """Return parts with positive net issues in the last four weeks, with their remaining ``cover_days``."""
    in_use_df = _stock_and_issues(tables, run_date, RATE_DAYS).where("issued > 0")
    cover_days = ratio(col("balance") * RATE_DAYS, "issued")
    return in_use_df.withColumn("cover_days", greatest(cover_days, lit(0.0)))


def days_of_cover(
    tables: TableMap, run_date: date, min_cover_days: int = 7
) -> DataFrame:
    """Compute days of cover at the four-week usage rate and label each part ``out``, ``low`` or ``ok``."""
    balance = col("balance")
    issued = col("issued")
    cover_days = when(balance <= 0, 0.0).when(
        issued > 0, ratio(balance * RATE_DAYS, issued)
    )
    alert = (
        when(balance <= 0, "out")
        .when(balance * RATE_DAYS < issued * min_cover_days, "low")
        .otherwise("ok")
    )
    return _stock_and_issues(tables, run_date, RATE_DAYS).select(
        *PART_KEY,
        balance,
        issued.alias(f"issued_{RATE_DAYS}d"),
        cover_days.alias("cover_days"),
        alert.alias("alert"),
    )


def idle_stock(tables: TableMap, run_date: date, min_idle_days: int = 60) -> DataFrame:
    """Return in-stock parts with no recent issues, flagging those written off in the part master."""
    last_issue_date = expr(
        f"max(move_date) FILTER (WHERE {ledger.IS_ISSUE} AND qty > 0)"
    )
    idle_df = (
        ledger.stock_as_of(
            tables, run_date, since=date.min, last_issue_date=last_issue_date
        )
        .withColumn("idle_days", datediff(lit(run_date), "last_issue_date"))
        .where(
            (col("balance") > 0)
            & (isnull("idle_days") | (col("idle_days") >= min_idle_days))
        )
    )
    master_df = normalize_keys(
        filter_by_codes(tables["part_master"], {"status_code": [OBSOLETE, DEAD_STOCK]})
    )
    written_off_df = distinct_rows(master_df, PART_KEY).withColumn(
        "written_off", lit(True)
    )
    return (
        idle_df.drop("division")
        .join(written_off_df, list(PART_KEY), "left")
        .fillna({"written_off": False})
    )


def overdue_receipts(
    tables: TableMap, run_date: date, lookback_days: int = 91, min_gaps: int = 3
) -> DataFrame:
    """Return parts in use whose wait for a receipt exceeds their longest gap in the last ``lookback_days``.

    The ledgers contain no purchase orders, so a part's receipt cadence is used as a proxy. This requires
    at least ``min_gaps`` gaps between receipt dates. ``cover_days`` is how long the current stock will last.
    """
    receipts_df = ledger.dated_movements(
        tables, Period.ending(run_date, lookback_days), [RECEIPT]
    )
    receipt_dates_df = distinct_rows(
        receipts_df.where("qty > 0"), [*PART_KEY, "move_date"]
    )
    previous_date = lag("move_date").over(
        Window.partitionBy(*PART_KEY).orderBy("move_date")
    )
    gap_stats_df = aggregate(
        receipt_dates_df.withColumn("gap", datediff("move_date", previous_date)),
        PART_KEY,
        gaps=count("gap"),
        last_receipt_date=F.max("move_date"),
        waiting_days=datediff(lit(run_date), F.max("move_date")),
        longest_gap_days=F.max("gap"),
    )
    overdue_df = gap_stats_df.where(
        f"gaps >= {min_gaps} AND waiting_days > longest_gap_days"
    ).drop("gaps")
    in_use_df = _parts_in_use(tables, run_date).select(
        *PART_KEY, "balance", "cover_days"
    )
    return overdue_df.join(in_use_df, list(PART_KEY))


def vendor_order_proposals(
    tables: TableMap, run_date: date, cover_days: int = 14
) -> DataFrame:
    """Propose orders that restock each part to its usage over the last ``cover_days``, split by vendor share.

    Each vendor's quantity is rounded up to a whole unit using exact division with a remainder.
    This avoids rounding errors: a third of 9 must be 3, not the ceiling of 3.0000001.
    """
    shortfalls_df = _stock_and_issues(tables, run_date, cover_days).where(
        "issued > balance"
    )
    shares_df = _vendor_shares(tables, run_date)
    orders_df = skew_join(
        shortfalls_df.withColumn("need_qty", to_amount(expr("issued - balance"))),
        shares_df,
        BUYING_KEY,
    )

    numerator = col("need_qty") * ifnull(to_scaled_integer("ratio"), lit(1))
    denominator = ifnull(to_scaled_integer("all_ratios"), lit(1))
    remainder = numerator % denominator
    order_qty = to_amount(
        (numerator - remainder) / denominator + (remainder > 0).cast("int")
    ).alias("order_qty")
    return orders_df.select(*PART_KEY, "vendor_code", "need_qty", order_qty)


def vendor_exposure(
    tables: TableMap, run_date: date, outage_days: int = 14
) -> DataFrame:
    """Estimate the impact of each vendor stopping deliveries on the run date.

    Counts the vendor's parts in use, the sole-sourced parts among them, and the sole-sourced parts
    that would run out within ``outage_days``. Also returns the days until the first sole-source stockout.
    """
    is_sole_source = "ratio = all_ratios"
    return aggregate(
        skew_join(
            _parts_in_use(tables, run_date),
            _vendor_shares(tables, run_date),
            BUYING_KEY,
            "inner",
        ),
        ["vendor_code"],
        used_keys=count("*"),
        sole_source_keys=expr(f"count_if({is_sole_source})"),
        critical_keys=expr(
            f"count_if({is_sole_source} AND balance * {RATE_DAYS} < issued * {outage_days})"
        ),
        days_to_first_stop=expr(f"min(cover_days) FILTER (WHERE {is_sole_source})"),
    )


def _vendor_shares(tables: TableMap, run_date: date) -> DataFrame:
    """Return each vendor's positive ``ratio`` per division and part, with their total in ``all_ratios``."""
    active_df = shares_on(tables["supplier_shares"], run_date).where("ratio > 0")
    shares_df = sum_by(active_df, [*BUYING_KEY, "vendor_code"], ["ratio"])
    return skew_join(
        shares_df,
        aggregate(shares_df, BUYING_KEY, all_ratios=total("ratio")),
        BUYING_KEY,
    )
