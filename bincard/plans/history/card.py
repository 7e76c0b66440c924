"""The stock card: every posting with its running balance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bincard.codes import PART_KEY, STOCK_LEDGERS
from bincard.functions.dates import epoch_hours, month_of
from bincard.functions.quantities import to_amount, total
from bincard.operators.aggregates import aggregate, union_all
from bincard.operators.running import add_running_aggregates
from bincard.operators.skew import find_hot_keys
from bincard.plans import part_ledger as ledger
from bincard.scratch import materialize
from bincard.sources.tables import TableMap


def part_stock_card(tables: TableMap) -> DataFrame:
    """Number entries and compute a running balance per part and month, by booking date and posting time.

    The opening balance enters the running aggregates as an entry with a null posting time, which
    sorts first. This avoids a join on hot keys, whose rows are sorted in hourly buckets.
    """
    entries = aggregate(
        union_all(
            ledger.dated_movements(tables, ledgers=STOCK_LEDGERS),
            ledger.opening_entries(tables),
        ),
        [*PART_KEY, "move_date", "posted_at"],
        opening_qty=F.max("opening_qty"),
        received_qty=total("qty", ledger.IS_RECEIPT),
        issued_qty=total("qty", ledger.IS_ISSUE),
    )
    entries = materialize(entries)
    running_totals = add_running_aggregates(
        entries.withColumn("month", month_of("move_date")),
        [*PART_KEY, "month"],
        blocks=["move_date", epoch_hours("posted_at")],
        order=["move_date", "posted_at"],
        hot=find_hot_keys(entries, PART_KEY),
        opening_qty=(F.max, "opening_qty"),
        entry_no=(F.sum, expr("int(posted_at IS NOT NULL)")),
        change=(F.sum, expr("received_qty - issued_qty")),
    )
    balance = to_amount(expr("opening_qty + change")).alias("balance")
    postings = running_totals.where("entry_no > 0 AND opening_qty IS NOT NULL")
    return postings.select(
        *PART_KEY,
        "move_date",
        "posted_at",
        "entry_no",
        "received_qty",
        "issued_qty",
        balance
    )
