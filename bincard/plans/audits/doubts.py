"""Detection of suspect slip lines and the stock discrepancy each would cause in isolation."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, explode, expr, ifnull, lit, log, when

from bincard.codes import LOCATION_KEY, PART_KEY
from bincard.functions.dates import as_date, timestamp_ntz_literal, month_of, real_date
from bincard.functions.quantities import to_amount
from bincard.operators.aggregates import aggregate
from bincard.operators.cleaning import normalize_keys
from bincard.operators.filters import ymd_period_prefilter
from bincard.operators.joins import salted_join
from bincard.operators.skew import find_hot_keys
from bincard.periods import Period
from bincard.plans import part_ledger as ledger
from bincard.plans.audits.postings import SLIP_LINE_KEY
from bincard.scratch import materialize
from bincard.sources.tables import TableMap

# Discrepancy kinds: next opening minus computed closing balance, and physical count minus opening balance.
CARRY_OVER, COUNT = "carry_over", "count"

# A quantity at least this many times the part's typical quantity is assumed to have extra zeros.
INFLATION_FACTOR = 20


class Cause(NamedTuple):
    """A SQL predicate matching a cause's slip lines, and a SQL multiplier of ``change`` that gives its effect."""

    applies: str
    multiple: str


# Posted with a missing or misspelt warehouse, or to the ledger that is excluded from the part's total.
_MISPLACED = f"if(kind = '{COUNT}', warehouse IS NULL, {ledger.IS_EXTRA})"
_IN_BALANCE = f"NOT {_MISPLACED} AND move_date IS NOT NULL AND cm IS NOT NULL"

CAUSES = {
    # Posted after month-end close: reflected in physical stock but not in the next opening balance.
    "late": Cause(
        f"{_IN_BALANCE} AND posted_date > last_day(move_date)",
        f"if(kind = '{COUNT}', 1, -1)",
    ),
    "doubled": Cause(f"{_IN_BALANCE} AND copies > 1", "1 - copies"),
    "inflated": Cause(
        f"{_IN_BALANCE} AND oversize >= {INFLATION_FACTOR}",
        "CAST(pow(0.1, round(log10(oversize))) AS decimal(10, 9)) - 1",
    ),
    # For the remaining causes, the goods moved but the line is excluded from the balance.
    "misdated": Cause(f"NOT {_MISPLACED} AND move_date IS NULL", "1"),
    "unkeyed": Cause(f"NOT {_MISPLACED} AND move_date IS NOT NULL AND cm IS NULL", "1"),
    "misplaced": Cause(_MISPLACED, "1"),
}


def slip_lines(tables: TableMap, months: Period | None) -> DataFrame:
    """Deduplicate non-zero part movements into slip lines with a ``copies`` count, optionally limited to ``months``."""
    rows = tables["part_movements"]
    if months:
        posted_in_period = (col("posted_at") >= timestamp_ntz_literal(months.first)) & (
            col("posted_at") < timestamp_ntz_literal(months.stop)
        )
        rows = rows.where(ymd_period_prefilter("move_ymd", months) | posted_in_period)
    movements = normalize_keys(rows).where("part_no <> '' AND qty <> 0")
    return aggregate(
        movements,
        SLIP_LINE_KEY,
        copies=count("*"),
        posted_date=as_date(F.min("posted_at")),
    )


def find_suspect_postings(lines: DataFrame) -> DataFrame:
    """Count suspect ``lines`` by location, ``month``, ``cause`` and ``effect``, keeping the lowest slip number.

    The effect depends on the ``kind`` of discrepancy. ``cm`` or ``warehouse`` is null if a line does
    not specify it, and a line without a valid movement date falls back to its posting month.
    """
    lines = _add_cause_inputs(lines).withColumn(
        "kind", explode(lit([CARRY_OVER, COUNT]))
    )
    suspect_lines = materialize(
        lines.where(" OR ".join(cause.applies for cause in CAUSES.values()))
    )
    group_keys = ["kind", *LOCATION_KEY, "month"]
    effects = [_cause_effect(cause).alias(name) for name, cause in CAUSES.items()]
    return aggregate(
        suspect_lines.unpivot(
            [*group_keys, "slip_no"], effects, "cause", "effect"
        ).where("effect <> 0"),
        [*group_keys, "cause", "effect"],
        lines=count("*"),
        slip_no=F.min("slip_no"),
    )


def _cause_effect(cause: Cause) -> Column:
    return when(expr(cause.applies), to_amount(expr(f"change * ({cause.multiple})")))


def _add_cause_inputs(lines: DataFrame) -> DataFrame:
    """Add the columns referenced by :data:`CAUSES` to the materialized :func:`slip_lines`."""
    group_keys = [*PART_KEY, "ledger"]
    abs_qty = F.abs("qty").cast("double")
    geometric_mean = exp(F.sum(log(abs_qty) * col("copies")) / F.sum("copies"))
    qty_stats = materialize(
        aggregate(
            lines,
            group_keys,
            usual=geometric_mean,
            largest=F.max(abs_qty),
            rows=count("*"),
        )
    )
    outlier_groups = qty_stats.where(f"largest >= {INFLATION_FACTOR} * usual")

    lines = lines.withColumn("move_date", real_date("move_ymd"))
    return salted_join(
        lines, outlier_groups, group_keys, find_hot_keys(qty_stats, group_keys, "rows")
    ).withColumns(
        {
            "month": month_of(ifnull("move_date", "posted_date")),
            "warehouse": expr(
                "if(warehouse <> '' AND warehouse = upper(warehouse), warehouse, NULL)"
            ),
            "oversize": abs_qty / col("usual"),
            "change": expr(ledger.WAREHOUSE_CHANGE),
        }
    )
