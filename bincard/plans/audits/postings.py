"""Audits of orphaned, duplicate and late postings, movements of inactive parts, and quantity outliers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, isnull, lit, when

from bincard import codes
from bincard.codes import LOCATION_KEY, PART_KEY
from bincard.functions.dates import as_date
from bincard.functions.quantities import to_amount, total
from bincard.operators.aggregates import aggregate, distinct_rows, union_all
from bincard.operators.cleaning import first_reason, normalize_keys
from bincard.operators.joins import skew_join, salted_join
from bincard.operators.running import lower_median
from bincard.operators.skew import find_hot_keys
from bincard.operators.timeline import each_day, month_to_date_levels
from bincard.periods import Period
from bincard.plans import part_ledger as ledger
from bincard.scratch import materialize
from bincard.sources.tables import TableMap

# Rows that match on these columns are duplicates of one slip line, regardless of posting time.
SLIP_LINE_KEY = ("slip_no", "ledger", *LOCATION_KEY, "move_ymd", "qty", "reject_flag")


def orphan_movements(tables: TableMap, run_date: date) -> DataFrame:
    """Summarize month-to-date movements excluded from balances by a missing key or opening row."""
    month = Period.month_to_date(run_date)
    movements = ledger.movements(tables, month)
    totals = aggregate(
        movements, ["ledger", *LOCATION_KEY], row_count=count("*"), qty=total("qty")
    )
    part_keys = distinct_rows(ledger.openings(tables, codes.TOTAL, month), PART_KEY)
    location_keys = distinct_rows(
        ledger.openings(tables, codes.WAREHOUSE, month), LOCATION_KEY
    )
    totals = skew_join(totals, part_keys.withColumn("listed", lit(True)), PART_KEY)
    totals = skew_join(
        totals, location_keys.withColumn("placed", lit(True)), LOCATION_KEY
    )
    reason = first_reason(
        {
            "no_key": expr(f"({ledger.HAS_KEY}) IS NOT TRUE"),
            "no_opening": isnull("listed"),
            "no_warehouse_opening": isnull("placed"),
        }
    )
    orphans = totals.withColumn("reason", reason).where("reason IS NOT NULL")
    return orphans.select("ledger", *LOCATION_KEY, "reason", "row_count", "qty")


def duplicate_postings(tables: TableMap) -> DataFrame:
    """Return slip lines posted more than once, with the surplus quantity they add to the ledgers."""
    slip_lines = aggregate(
        ledger.movements(tables).where("slip_no IS NOT NULL"),
        SLIP_LINE_KEY,
        copies=count("*"),
        surplus_qty=to_amount(expr("qty * (count(*) - 1)")),
        first_posted_at=F.min("posted_at"),
        last_posted_at=F.max("posted_at"),
    )
    return slip_lines.where("copies > 1")


def late_posting_restatements(tables: TableMap, period: Period) -> DataFrame:
    """Return the end-of-day balances that were restated by late-arriving movements.

    A late movement adds to the pending quantity on its movement date and is subtracted on its posting
    date. Each day's difference is then a running sum, which avoids a range join of movements to days.
    """
    movements = ledger.dated_movements(
        tables, period.from_month_start(), codes.STOCK_LEDGERS
    )
    movements = movements.withColumns(
        {"posted_date": as_date("posted_at"), "signed": expr(ledger.STOCK_CHANGE)}
    )
    move_event = (
        "struct(move_date, signed AS change, int(posted_date > move_date) AS pending)"
    )
    post_event = "struct(posted_date AS move_date, NULL AS change, -1 AS pending)"
    is_late_same_month = (
        "posted_date > move_date AND posted_date <= last_day(move_date)"
    )
    events = f"inline(if({is_late_same_month}, array({move_event}, {post_event}), array({move_event})))"
    entries = union_all(
        movements.selectExpr(*PART_KEY, "signed", events),
        ledger.opening_entries(tables, period),
    )
    measures = {
        "opening_qty": to_amount(F.max("opening_qty")),
        "change": total("change"),
        "late_qty": total("signed * pending", "pending <> 0"),
        "late_rows": F.sum("pending"),
    }
    daily_totals = aggregate(entries, [*PART_KEY, "move_date"], **measures)
    running_totals = month_to_date_levels(
        daily_totals, PART_KEY, "move_date", list(measures)
    )
    restated = running_totals.where("opening_qty IS NOT NULL AND late_rows > 0")
    return each_day(restated, period, "stock_date").select(
        *PART_KEY,
        "stock_date",
        to_amount(expr("opening_qty + change - late_qty")).alias("known_balance"),
        to_amount(expr("opening_qty + change")).alias("final_balance"),
        "late_rows",
    )


def inactive_parts(tables: TableMap) -> DataFrame:
    """Return the part keys marked inactive by any master row, with the most severe ``state``.

    ``stop_ymd`` is the earliest stop date if that state is stopped, and null otherwise.
    """
    master = normalize_keys(tables["part_master"]).where(ledger.HAS_KEY)
    inactive = master.where(
        col("status_code").isin(codes.OBSOLETE, codes.DEAD_STOCK)
        | ((col("status_code") == codes.STOPPED) & (col("stop_ymd") != ""))
    )
    # Lower status codes are more severe.
    most_severe = aggregate(
        inactive, PART_KEY, status_code=F.min("status_code"), stop_ymd=F.min("stop_ymd")
    )
    state = first_reason(
        {
            label: col("status_code") == code
            for code, label in codes.STATUS_LABELS.items()
        }
    )
    stop_ymd = when(col("status_code") == codes.STOPPED, col("stop_ymd"))
    return most_severe.select(
        *PART_KEY, state.alias("state"), stop_ymd.alias("stop_ymd")
    )


def movements_after_stop(tables: TableMap) -> DataFrame:
    """Summarize movements of obsolete or dead-stock parts, and of stopped parts from their stop date on."""
    daily_totals = aggregate(
        ledger.dated_movements(tables),
        [*PART_KEY, "ledger", "move_ymd", "move_date"],
        row_count=count("*"),
        qty=total("qty"),
    )
    inactive_movements = daily_totals.join(inactive_parts(tables), list(PART_KEY))
    violations = inactive_movements.where("stop_ymd IS NULL OR move_ymd >= stop_ymd")
    return aggregate(
        violations,
        [*PART_KEY, "ledger", "state", "stop_ymd"],
        row_count=F.sum("row_count"),
        qty=total("qty"),
        last_move_date=F.max("move_date"),
    )


def issue_quantity_outliers(
    tables: TableMap, min_issues: int = 10, median_factor: int = 5, mad_factor: int = 10
) -> DataFrame:
    """Return issues above both ``median_factor * median`` and ``median + mad_factor * MAD`` for their part.

    The median and the median absolute deviation (MAD) are exact, computed from counts of each distinct
    quantity. The MAD is computed only for parts whose largest issue exceeds the first threshold.
    """
    issues = ledger.movements(tables, ledgers=[codes.ISSUE]).where(
        f"{ledger.HAS_KEY} AND qty > 0"
    )
    qty_counts = materialize(aggregate(issues, [*PART_KEY, "qty"], issues=count("*")))
    part_stats = aggregate(
        qty_counts, PART_KEY, all_issues=F.sum("issues"), largest=F.max("qty")
    )
    candidates = (
        lower_median(qty_counts, PART_KEY, "qty", "issues", "median_qty")
        .join(part_stats, list(PART_KEY))
        .where(
            (col("all_issues") >= min_issues)
            & (col("largest") > col("median_qty") * median_factor)
        )
    )
    deviations = skew_join(
        qty_counts, candidates.select(*PART_KEY, "median_qty"), PART_KEY, "inner"
    )
    deviations = materialize(
        deviations.withColumn("deviation", expr("abs(qty - median_qty)"))
    )
    mad_stats = lower_median(
        deviations, [*PART_KEY, "median_qty"], "deviation", "issues", "spread_qty"
    )

    threshold = greatest(
        col("median_qty") * median_factor,
        col("median_qty") + col("spread_qty") * mad_factor,
    )
    joined = salted_join(
        issues,
        mad_stats,
        PART_KEY,
        find_hot_keys(qty_counts, PART_KEY, "issues"),
        "inner",
    )
    stat_cols = [to_amount(name).alias(name) for name in ("median_qty", "spread_qty")]
    return joined.where(col("qty") > threshold).select(
        "slip_no", *PART_KEY, "move_ymd", "qty", *stat_cols
    )
