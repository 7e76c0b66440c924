"""Detect drift between the current-stock table and the ledger balances caused by the refresh rules."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    expr,
    ifnull,
    isnotnull,
    lit,
    max_by,
    nvl2,
    when,
)

from bincard.codes import PART_KEY
from bincard.functions.labels import null_to_empty
from bincard.functions.numbers import whole_units
from bincard.functions.quantities import to_amount, null_to_zero, total
from bincard.operators.aggregates import aggregate
from bincard.operators.cleaning import first_reason
from bincard.operators.joins import skew_join
from bincard.periods import Period
from bincard.plans import part_ledger as ledger
from bincard.sources.tables import TableMap


def current_stock_drift(tables: TableMap, run_date: date) -> DataFrame:
    """Return parts whose stored inventory differs from their balance after month-to-date daily refreshes.

    The stored value is derived without replaying the daily runs. A part with any non-zero balance
    was written on the run date. Any other part was last written the day before its last change,
    which took it to zero, so its balance on that day was the negative of that change.
    """
    month = Period.month_to_date(run_date)
    movements = ledger.counted_movements(tables, month)
    daily_changes = aggregate(
        movements, [*PART_KEY, "day"], change=total(ledger.STOCK_CHANGE)
    )
    net_changes = aggregate(
        daily_changes.where("change <> 0"),
        PART_KEY,
        change=total("change"),
        eve=date_sub(F.max("day"), 1),
        eve_balance=-max_by("change", "day"),
    )
    joined = skew_join(
        ledger.distinct_openings(tables, run_date), net_changes, PART_KEY
    )
    balances = joined.withColumn(
        "balance", to_amount(col("opening_qty") + null_to_zero("change"))
    )
    parts = aggregate(
        balances.where("balance IS NOT NULL"),
        [null_to_empty("part_no").alias("part_no"), "cm", "eve", "eve_balance"],
        today=F.max(when(col("balance") != 0, whole_units("balance"))),
        balance=F.max("balance"),
    )
    cause = first_reason(
        {
            "zero": expr("balance = 0"),
            "fraction": expr("balance % 1 <> 0"),
            "range": whole_units("balance") == 0,
            "repeated_opening": lit(True),
        }
    )
    stored_inventory = parts.where(
        isnotnull("today") | (col("eve") >= month.first)
    ).select(
        *PART_KEY,
        ifnull("today", whole_units("eve_balance")).alias("inventory"),
        nvl2("today", lit(run_date), "eve").alias("written_date"),
        "balance",
        cause.alias("cause"),
    )
    return stored_inventory.where("inventory <> balance")
