"""Base views of the component tables, shared by all part plans. String columns are trimmed."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from bincard.codes import (
    EXTRA,
    ISSUE,
    PART_KEY,
    RECEIPT,
    REJECT_FLAG,
    STOCK_LEDGERS,
    TOTAL,
)
from bincard.functions.dates import (
    parse_ymd,
    first_valid_date_on_or_after,
    is_valid_date,
    parse_ym,
)
from bincard.functions.quantities import to_amount, null_to_zero, total
from bincard.operators.aggregates import aggregate, distinct_rows, union_all
from bincard.operators.cleaning import normalize_keys
from bincard.operators.filters import (
    filter_ymd_in_period,
    filter_ym_in_period,
    filter_by_codes,
)
from bincard.operators.timeline import clipped_to, month_to_date_levels
from bincard.periods import Period, ymd
from bincard.sources.tables import TableMap

# SQL predicates on trimmed movement rows.
HAS_KEY = "part_no <> '' AND cm IS NOT NULL"
IS_RECEIPT = f"ledger = '{RECEIPT}'"
IS_ISSUE = f"ledger = '{ISSUE}'"
IS_EXTRA = f"ledger = '{EXTRA}'"
IS_REJECT_IN = f"{IS_ISSUE} AND reject_flag = '{REJECT_FLAG}'"
IS_REJECT_OUT = f"{IS_RECEIPT} AND qty < 0"

# Signed change in a part's total, warehouse and rejected stock from a movement; null if not applicable.
STOCK_CHANGE = f"CASE WHEN {IS_RECEIPT} THEN qty WHEN {IS_ISSUE} THEN -qty END"
WAREHOUSE_CHANGE = (
    f"CASE WHEN {IS_RECEIPT} THEN qty WHEN {IS_ISSUE} OR {IS_EXTRA} THEN -qty END"
)
REJECT_CHANGE = f"CASE WHEN {IS_REJECT_OUT} THEN qty WHEN {IS_REJECT_IN} THEN -qty END"

# Sort order of each key's rows in the output of balance_intervals().
INTERVAL_ORDER = ("month", "move_date")


def booked_within(period: Period) -> str:
    """Build a SQL predicate that matches movements booked in the period."""
    return f"move_ymd BETWEEN '{ymd(period.first)}' AND '{ymd(period.last)}'"


def movements(
    tables: TableMap, period: Period | None = None, ledgers: Collection[str] = ()
) -> DataFrame:
    """Return part movements, optionally filtered by ``ledgers`` and ``period``. Dates are compared as strings."""
    df = filter_by_codes(
        tables["part_movements"], {"ledger": ledgers} if ledgers else {}
    )
    return normalize_keys(
        filter_ymd_in_period(df, "move_ymd", period) if period else df
    )


def counted_movements(tables: TableMap, run_period: Period) -> DataFrame:
    """Return the receipts and issues a stock job includes on any of the run dates, with the earliest as ``day``."""
    period = run_period.from_month_start()
    in_any_month = " OR ".join(
        booked_within(Period.month_of(start)) for start in period.month_starts
    )
    included = movements(tables, period, STOCK_LEDGERS).where(
        f"{HAS_KEY} AND ({in_any_month})"
    )
    return included.withColumn("day", first_valid_date_on_or_after("move_ymd"))


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Filter trimmed movements to those with a valid booking date, parsed into ``move_date``."""
    return df.where(is_valid_date("move_ymd")).withColumn(
        "move_date", parse_ymd("move_ymd")
    )


def dated_movements(
    tables: TableMap, period: Period | None = None, ledgers: Collection[str] = ()
) -> DataFrame:
    """Return the movements that have a key, a quantity and a valid booking date (``move_date``)."""
    return filter_valid_dates(
        movements(tables, period, ledgers).where(f"{HAS_KEY} AND qty IS NOT NULL")
    )


def usage(tables: TableMap, period: Period) -> DataFrame:
    """Return production consumption: main issue ledger rows with a valid date and a positive quantity."""
    return dated_movements(tables, period, [ISSUE]).where("qty > 0")


def openings(tables: TableMap, book: str, period: Period | None = None) -> DataFrame:
    """Return one book's opening balances, including duplicates, for the months that overlap the period."""
    df = filter_by_codes(tables["part_openings"], {"book": [book]})
    return normalize_keys(filter_ym_in_period(df, period) if period else df)


def listed_parts(tables: TableMap, period: Period) -> DataFrame:
    """Return the opening rows that the stock jobs report on. Rows with a missing part number are kept."""
    return openings(tables, TOTAL, period).where("cm IS NOT NULL")


def distinct_openings(tables: TableMap, run_date: date) -> DataFrame:
    """Deduplicate the run month's :func:`listed_parts`, for results that list each part only once."""
    return distinct_rows(
        listed_parts(tables, Period.month_of(run_date)), [*PART_KEY, "opening_qty"]
    )


def monthly_divisions(tables: TableMap) -> DataFrame:
    """Return the purchasing ``division`` per key and valid ``month``, taking the minimum if there are several."""
    df = openings(tables, TOTAL).where(HAS_KEY).where(is_valid_date(expr("ym || '01'")))
    return aggregate(
        df, [*PART_KEY, parse_ym("ym").alias("month")], division=F.min("division")
    )


def stock_as_of(
    tables: TableMap, day: date, since: date | None = None, **measures: Column
) -> DataFrame:
    """Return ``division`` and ``balance`` for each key with a known balance at the end of ``day``.

    Duplicate opening rows for a key resolve to the maximum quantity and the minimum division.
    ``measures`` are extra aggregates over the key's receipts and issues, computed in the same pass and
    null for a key without movements. They cover the month to date, or start at ``since`` if that is earlier.
    """
    month = Period.month_to_date(day)
    stock_movements = dated_movements(
        tables, Period(min(since or month.first, month.first), day), STOCK_LEDGERS
    )
    totals = aggregate(
        stock_movements,
        PART_KEY,
        change=total(STOCK_CHANGE, booked_within(month)),
        **measures,
    )
    opening_balances = aggregate(
        openings(tables, TOTAL, month).where(HAS_KEY),
        PART_KEY,
        opening_qty=F.max("opening_qty"),
        division=F.min("division"),
    )
    balance = to_amount(col("opening_qty") + null_to_zero("change")).alias("balance")
    joined = opening_balances.where("opening_qty IS NOT NULL").join(
        totals, list(PART_KEY), "left"
    )
    return joined.select(*PART_KEY, "division", balance, *measures)


def opening_entries(tables: TableMap, period: Period | None = None) -> DataFrame:
    """Return non-null opening balances, dated the first of their month so they can be unioned with movements."""
    df = openings(tables, TOTAL, period).where(f"{HAS_KEY} AND opening_qty IS NOT NULL")
    return filter_valid_dates(
        df.selectExpr(*PART_KEY, "ym || '01' AS move_ymd", "opening_qty")
    )


def balance_intervals(tables: TableMap, period: Period) -> DataFrame:
    """Return each key's ``balance`` and month-to-date ``issued_qty`` per ``[valid_from, valid_to)`` interval.

    The intervals cover exactly the days of the period in months for which the key has an opening balance.
    ``move_date`` is the date the balance took effect, which may be before the period.
    """
    stock_movements = dated_movements(tables, period.from_month_start(), STOCK_LEDGERS)
    measures = {
        "opening_qty": to_amount(F.max("opening_qty")),
        "change": total(STOCK_CHANGE),
        "issued_qty": total("qty", IS_ISSUE),
    }
    entries = union_all(stock_movements, opening_entries(tables, period))
    daily_totals = aggregate(entries, [*PART_KEY, "move_date"], **measures)
    levels = month_to_date_levels(daily_totals, PART_KEY, "move_date", list(measures))
    intervals = clipped_to(
        levels.withColumn("move_date", col("valid_from")), period
    ).where("opening_qty IS NOT NULL")
    balance = to_amount(expr("opening_qty + change")).alias("balance")
    return intervals.select(
        *PART_KEY, *INTERVAL_ORDER, "valid_from", "valid_to", balance, "issued_qty"
    )
