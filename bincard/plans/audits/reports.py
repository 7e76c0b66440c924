"""Audit reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from bincard.periods import Period
from bincard.plans.audits import (
    books,
    deliveries,
    discrepancies,
    drift,
    masters,
    omissions,
    postings,
    sources,
    suspicion,
)
from bincard.run import STANDARD_RUN, Run
from bincard.sources.tables import Tables, open_tables


def _last_two_closed_months(run: Run) -> Period:
    end_date = run.day.replace(day=1) - timedelta(1)
    return Period((end_date.replace(day=1) - timedelta(1)).replace(day=1), end_date)


def check_sources(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Count null and duplicate keys per source table; raise if a table differs from its declared schema."""
    tables = open_tables(spark, source)
    tables.verify(*sources.EXPECTED_KEYS)
    return sources.check_sources(tables)


def ledger_calendar(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Map the ledgers' date strings to dates, date keys and month bounds."""
    return sources.ledger_calendar(open_tables(spark, source))


def opening_continuity(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Report parts whose closing balance in either of the last two months differs from the next opening."""
    return books.opening_continuity(
        open_tables(spark, source), _last_two_closed_months(run)
    )


def warehouse_reconciliation(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Explain the differences between each part's summed warehouse balances and its total balance."""
    return books.warehouse_reconciliation(open_tables(spark, source), run.day)


def stocktake_variance(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Compare manually entered stocktake counts with booked opening balances, per month and warehouse."""
    return books.stocktake_variance(open_tables(spark, source))


def goods_book_reconciliation(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Report models whose booked inflows and outflows differ from the ledgers in any month of the quarter."""
    return books.goods_book_reconciliation(
        open_tables(spark, source), run.quarter, run.company, run.sites
    )


def explain_stock_discrepancies(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Report the postings most likely to have caused each carry-over or stocktake discrepancy."""
    return discrepancies.explain_stock_discrepancies(open_tables(spark, source))


def orphan_movements(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Report month-to-date movements that the stock jobs exclude."""
    return postings.orphan_movements(open_tables(spark, source), run.day)


def duplicate_postings(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Report slip lines that were posted more than once."""
    return postings.duplicate_postings(open_tables(spark, source))


def late_posting_restatements(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Report the quarter's daily balances that were restated by backdated movements."""
    return postings.late_posting_restatements(open_tables(spark, source), run.quarter)


def movements_after_stop(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Report inactive parts that still have movements."""
    return postings.movements_after_stop(open_tables(spark, source))


def issue_quantity_outliers(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Report issues far larger than the part's median issue quantity."""
    return postings.issue_quantity_outliers(open_tables(spark, source))


def suspicious_posting_scores(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Rank all postings by anomaly score across quantity, warehouse, timing, delay, part status and key."""
    return suspicion.suspicious_posting_scores(open_tables(spark, source))


def unit_version_conflicts(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Report overlaps, duplicates and gaps in the unit-of-measure versions."""
    return masters.unit_version_conflicts(open_tables(spark, source))


def supplier_share_coverage(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Report periods in which a part's vendor shares do not sum to 100 percent."""
    return masters.supplier_share_coverage(open_tables(spark, source))


def current_stock_drift(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Report parts whose published current stock is incorrect after daily refreshes, with the cause."""
    return drift.current_stock_drift(open_tables(spark, source), run.day)


def cross_month_deliveries(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Report deliveries loaded in more than one month."""
    return deliveries.cross_month_deliveries(open_tables(spark, source))


def delivery_pick_mismatches(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Report loaded deliveries whose order lines do not match their picking records."""
    return deliveries.delivery_pick_mismatches(open_tables(spark, source))


def orphan_key_repairs(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Suggest a repair for each part key whose movements the stock jobs exclude."""
    return omissions.orphan_key_repairs(open_tables(spark, source), run.day)


def unlisted_goods(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Report models that have stock but are missing from the goods snapshot, with the reason."""
    return omissions.unlisted_goods(
        open_tables(spark, source), run.day, run.company, run.sites
    )


def goods_book_continuity(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Report goods accounts from the last two months that do not balance or are carried over incorrectly."""
    return books.goods_book_continuity(
        open_tables(spark, source), _last_two_closed_months(run), run.company
    )
