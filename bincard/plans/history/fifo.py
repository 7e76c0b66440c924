"""First-in, first-out (FIFO) stock aging and issue matching."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, ifnull, least, lit

from bincard.codes import PART_KEY, RECEIPT, STOCK_LEDGERS
from bincard.functions.quantities import to_amount, null_to_zero, total
from bincard.operators.aggregates import aggregate, union_all
from bincard.operators.joins import skew_join
from bincard.operators.matching import match_in_order
from bincard.periods import Period
from bincard.plans import goods_ledger
from bincard.plans import part_ledger as ledger
from bincard.plans.goods.stock import with_inventory
from bincard.sources.tables import TableMap

# Maximum age in days (inclusive) for each age band; the last band is unbounded.
AGE_BANDS = {"age_0_7": 7, "age_8_30": 30, "age_31_60": 60, "age_over_60": None}


def fifo_stock_aging(tables: TableMap, run_date: date) -> DataFrame:
    """Split each part's positive balance into age bands and a remainder not covered by any receipt."""
    receipt_measures = {
        band: total(
            "qty", f"{ledger.IS_RECEIPT} AND qty > 0 AND {ledger.booked_within(period)}"
        )
        for band, period in _age_band_periods(run_date).items()
    }
    in_stock = ledger.stock_as_of(
        tables, run_date, since=date.min, **receipt_measures
    ).where("balance > 0")
    return in_stock.select(*PART_KEY, "balance", *_split_by_age_band("balance"))


def goods_stock_aging(
    tables: TableMap, run_date: date, company: str, sites: Collection[str]
) -> DataFrame:
    """Split each active model's positive inventory into age bands by pallet receipt date."""
    pallets = goods_ledger.pallet_moves(tables, Period.through(run_date), company)
    receipt_totals = aggregate(
        pallets.where(f"{goods_ledger.IS_INBOUND} AND qty > 0"),
        ["model"],
        **{
            band: total("qty", f"moved_at >= DATE '{period.first}'")
            for band, period in _age_band_periods(run_date).items()
        },
    )
    models = with_inventory(
        goods_ledger.products(tables), tables, run_date, company, sites
    )
    in_stock = skew_join(models.where("inventory > 0"), receipt_totals, ["model"])
    return in_stock.select(
        "model", "factory", "inventory", *_split_by_age_band("inventory")
    )


def _age_band_periods(run_date: date) -> dict[str, Period]:
    """Map each age band to the cumulative period from its maximum age through ``run_date``."""
    return {
        band: (
            Period.through(run_date)
            if max_age is None
            else Period.ending(run_date, max_age + 1)
        )
        for band, max_age in AGE_BANDS.items()
    }


def _split_by_age_band(stock_col: str) -> list[Column]:
    """Split ``stock_col`` into age bands, given a column of cumulative receipts for each band.

    Under FIFO, stock on hand comes from the latest receipts. The stock up to a given age is therefore
    the receipts up to that age, capped at the total stock, so receipts do not need sorting.
    """
    cumulative = [
        lit(0),
        *(least(stock_col, null_to_zero(band)) for band in AGE_BANDS),
        col(stock_col),
    ]
    return [
        to_amount(upper - lower).alias(name)
        for name, lower, upper in zip(
            [*AGE_BANDS, "untraced_qty"], cumulative, cumulative[1:]
        )
    ]


def fifo_issue_matching(tables: TableMap, period: Period) -> DataFrame:
    """Match daily issues to daily receipts in FIFO order; ``receipt_date`` is null for unmatched quantities.

    The first month's opening balance is treated as the oldest receipt, dated the day before that month.
    """
    period = period.from_month_start()
    openings = ledger.opening_entries(tables, Period.month_of(period.first)).where(
        "opening_qty > 0"
    )
    entries = union_all(
        ledger.dated_movements(tables, period, STOCK_LEDGERS).where("qty > 0"),
        openings.withColumns(
            {"ledger": lit(RECEIPT), "move_date": lit(period.first - timedelta(1))}
        ),
    )
    daily_totals = aggregate(
        entries,
        [*PART_KEY, "ledger", "move_date"],
        qty=ifnull(F.max("opening_qty"), total("qty")),
    )
    matches = match_in_order(
        daily_totals, PART_KEY, is_demand=expr(ledger.IS_ISSUE), turn=col("move_date")
    )
    return matches.withColumnsRenamed(
        {"demand": "issue_date", "supply": "receipt_date"}
    )
