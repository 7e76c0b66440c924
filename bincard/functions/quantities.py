"""Exact stock arithmetic. Sums and balances are ``decimal(28,4)`` throughout."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ifnull, lit, try_divide

from bincard.functions import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(28,4)"


def to_amount(col: ColumnOrName) -> Column:
    return as_column(col).cast(AMOUNT_TYPE)


def null_to_zero(col: ColumnOrName) -> Column:
    return ifnull(col, lit(0))


def total(expr: str, condition: str | None = None) -> Column:
    """Sum SQL expression ``expr`` over the rows matching ``condition``, defaulting to 0."""
    return F.expr(
        f"CAST(coalesce({_filtered_sum(expr, condition)}, 0) AS {AMOUNT_TYPE})"
    )


def total_or_null(expr: str, condition: str | None = None) -> Column:
    """Like :func:`total`, but return null when there are no values to sum."""
    return F.expr(f"CAST({_filtered_sum(expr, condition)} AS {AMOUNT_TYPE})")


def _filtered_sum(expr: str, condition: str | None) -> str:
    # FILTER, which the Column API lacks, skips the wide decimal aggregation buffer for
    # non-matching rows; sum(when(...)) would decode and encode it for every row.
    return f"sum({expr}) FILTER (WHERE {condition})" if condition else f"sum({expr})"


def roll_forward(
    opening: ColumnOrName, inflow: ColumnOrName, outflow: ColumnOrName
) -> Column:
    """Return ``opening + inflow - outflow``. Null flows count as 0; a null opening balance gives null."""
    return to_amount(as_column(opening) + null_to_zero(inflow) - null_to_zero(outflow))


def reject_balance(
    opening: ColumnOrName, reject_in: ColumnOrName, reject_out: ColumnOrName
) -> Column:
    """Return the rejected stock balance. The opening also defaults to 0, since most parts have none."""
    return roll_forward(null_to_zero(opening), reject_in, reject_out)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null when the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def to_scaled_integer(col: ColumnOrName) -> Column:
    """Scale an amount by 10,000 to an integer, so that multiplying amounts loses no precision."""
    return (as_column(col) * 10_000).cast("decimal(32,0)")
