"""Month-to-date balances: opening balance plus receipts minus issues.

Opening balances are the driving table for every result. Each opening row gets the full totals for
its key, even if the key is duplicated, and parts with movements but no opening row are excluded.
Dates are compared as strings, so a malformed date that sorts within the period is included.
Movements are aggregated before the join, so hot keys do not skew it.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from bincard.codes import (
    ISSUE,
    LOCATION_KEY,
    PART_KEY,
    RECEIPT,
    REJECT,
    STOCK_LEDGERS,
    WAREHOUSE,
)
from bincard.functions.quantities import (
    to_amount,
    null_to_zero,
    reject_balance,
    roll_forward,
    total,
    total_or_null,
)
from bincard.operators.aggregates import aggregate, union_all
from bincard.operators.joins import attach_movements, expand_lines
from bincard.periods import Period
from bincard.plans import part_ledger as ledger
from bincard.sources.tables import TableMap

# Movement totals, as measure name -> (expression to sum, row predicate).
TOTALS = {
    "received_qty": ("qty", ledger.IS_RECEIPT),
    "issued_qty": ("qty", ledger.IS_ISSUE),
    "extra_qty": ("qty", ledger.IS_EXTRA),
    "reject_in": ("-qty", ledger.IS_REJECT_IN),
    "reject_out": ("-qty", ledger.IS_REJECT_OUT),
}


def ledger_totals(
    tables: TableMap,
    run_date: date,
    measures: Sequence[str],
    ledgers: Collection[str] = STOCK_LEDGERS,
    keys: Sequence[str] = PART_KEY,
) -> DataFrame:
    """Compute the requested month-to-date :data:`TOTALS` per key. The movements may be a streaming DataFrame."""
    movements = ledger.movements(tables, Period.month_to_date(run_date), ledgers).where(
        ledger.HAS_KEY
    )
    return aggregate(
        movements, keys, **{name: total(*TOTALS[name]) for name in measures}
    )


def receipt_totals(tables: TableMap, run_date: date) -> DataFrame:
    """Compute each part's net received quantity and outbound reject returns (negative receipts)."""
    return ledger_totals(tables, run_date, ["received_qty", "reject_out"], [RECEIPT])


def issue_totals(tables: TableMap, run_date: date) -> DataFrame:
    """Compute each part's net issued quantity and rejects returned from the production line."""
    return ledger_totals(tables, run_date, ["issued_qty", "reject_in"], [ISSUE])


def with_balance(
    openings: DataFrame, totals: DataFrame, keys: Sequence[str] = PART_KEY
) -> DataFrame:
    """Join movement totals to the opening rows and add the resulting ``balance``."""
    joined = attach_movements(openings, totals, keys)
    return joined.withColumn(
        "balance", roll_forward("opening_qty", "received_qty", "issued_qty")
    )


def part_balances(
    tables: TableMap, run_date: date, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each listed part's receipts, issues and balance, keeping ``extra_cols`` from the opening rows."""
    parts = ledger.listed_parts(tables, Period.month_of(run_date))
    parts = parts.select(*PART_KEY, *extra_cols, "opening_qty")
    return with_balance(
        parts, ledger_totals(tables, run_date, ["received_qty", "issued_qty"])
    )


def reject_openings(tables: TableMap, run_date: date) -> DataFrame:
    df = ledger.openings(tables, REJECT, Period.month_of(run_date))
    return df.selectExpr(*PART_KEY, "opening_qty AS reject_opening")


def reject_balances(tables: TableMap, run_date: date) -> DataFrame:
    """Compute each listed part's rejected stock: opening balance plus production rejects minus outbound returns."""
    parts = ledger.listed_parts(tables, Period.month_of(run_date)).select(*PART_KEY)
    openings = expand_lines(parts, reject_openings(tables, run_date), PART_KEY)
    joined = attach_movements(
        openings, ledger_totals(tables, run_date, ["reject_in", "reject_out"]), PART_KEY
    )
    return joined.withColumns(
        {
            "reject_opening": null_to_zero("reject_opening"),
            "reject_qty": reject_balance("reject_opening", "reject_in", "reject_out"),
        }
    )


def warehouse_openings(tables: TableMap, run_date: date) -> DataFrame:
    df = ledger.openings(tables, WAREHOUSE, Period.month_of(run_date))
    return df.where(ledger.HAS_KEY).select(*LOCATION_KEY, "opening_qty")


def warehouse_balances(tables: TableMap, run_date: date) -> DataFrame:
    """Compute the balance of each warehouse opening row. Only warehouse balances include both issue ledgers."""
    totals = ledger_totals(
        tables, run_date, ["received_qty", "issued_qty", "extra_qty"], (), LOCATION_KEY
    )
    combined_totals = totals.withColumn(
        "issued_qty", to_amount(expr("issued_qty + extra_qty"))
    ).drop("extra_qty")
    return with_balance(
        warehouse_openings(tables, run_date), combined_totals, LOCATION_KEY
    )


def location_totals(
    tables: TableMap, run_date: date, measures: Sequence[str] = ()
) -> DataFrame:
    """Compute the requested :data:`TOTALS` and the sum of :func:`warehouse_balances` per part and warehouse.

    Opening balances and movements are unioned and aggregated together, which takes one shuffle and no join.
    """
    movements = ledger.movements(tables, Period.month_to_date(run_date)).where(
        ledger.HAS_KEY
    )
    balance = total_or_null("opening_qty") + count("opening_qty") * total(
        ledger.WAREHOUSE_CHANGE
    )
    return aggregate(
        union_all(movements, warehouse_openings(tables, run_date)),
        LOCATION_KEY,
        balance=to_amount(balance),
        **{name: total(*TOTALS[name]) for name in measures},
    )
