"""Month-end close: carry closing balances forward as the next month's opening balances."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from bincard.codes import LOCATION_KEY, PART_KEY, REJECT, TOTAL, WAREHOUSE
from bincard.functions.quantities import to_amount, null_to_zero, total, total_or_null
from bincard.operators.aggregates import aggregate, union_all
from bincard.operators.cleaning import normalize_keys
from bincard.operators.filters import filter_ym_in_run_month, filter_by_codes
from bincard.periods import Period, ym
from bincard.plans import part_ledger as ledger
from bincard.sources.tables import TableMap

BOOK_CHANGES = {
    TOTAL: ledger.STOCK_CHANGE,
    WAREHOUSE: ledger.WAREHOUSE_CHANGE,
    REJECT: ledger.REJECT_CHANGE,
}


def next_openings(tables: TableMap, day_in_month: date) -> DataFrame:
    """Compute next month's opening balance for every account with an opening row or a movement this month.

    An account is a part in the total or reject book, or a part and warehouse in the warehouse book.
    New parts start from 0, and duplicate opening rows resolve to the maximum quantity. A part's
    purchasing division is carried forward so that next month's jobs can still look up its vendor.
    """
    month = Period.month_of(day_in_month)
    changes = {
        f"{book}_change": total_or_null(change) for book, change in BOOK_CHANGES.items()
    }
    book_cols = [col(f"{book}_change").alias(book) for book in BOOK_CHANGES]
    movement_totals = (
        aggregate(ledger.dated_movements(tables, month), LOCATION_KEY, **changes)
        .unpivot(list(LOCATION_KEY), book_cols, "book", "change")
        .where("change IS NOT NULL")
    )
    books = filter_by_codes(tables["part_openings"], {"book": list(BOOK_CHANGES)})
    openings = normalize_keys(filter_ym_in_run_month(books, day_in_month))
    entries = (
        union_all(movement_totals, openings.where(ledger.HAS_KEY))
        .where(f"book <> '{WAREHOUSE}' OR warehouse IS NOT NULL")
        .withColumn("warehouse", expr(f"if(book = '{WAREHOUSE}', warehouse, NULL)"))
    )
    closing_balance = to_amount(null_to_zero(F.max("opening_qty")) + total("change"))
    division = expr(f"min(division) FILTER (WHERE book = '{TOTAL}')")
    accounts = aggregate(
        entries,
        ["book", *PART_KEY, "warehouse"],
        opening_qty=closing_balance,
        division=division,
    )
    return accounts.select(lit(ym(month.stop)).alias("ym"), "*")
