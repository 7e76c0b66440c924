"""Dry runs: each report runs a job against a new scratch folder and returns the table it wrote.

They preview what a job would publish without modifying the production tables.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, ifnull, isnull, lit, when

from bincard.functions.dates import parse_ymd
from bincard.functions.quantities import total
from bincard.jobs import current, layouts, ledgers, snapshots
from bincard.operators.aggregates import aggregate, union_all
from bincard.operators.cleaning import normalize_keys
from bincard.run import STANDARD_RUN, Run
from bincard.scratch import scratch_path
from bincard.sinks.store import Store
from bincard.sources.tables import Tables, open_tables

CLOSE_OF_BUSINESS = time(18)


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty table store in the shared scratch folder."""
    return Store(spark, scratch_path(spark, "trial"))


def publish_part_snapshot(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the run date's morning snapshot, with each part's stock and main vendor."""
    store = create_scratch_store(spark)
    snapshots.publish_part_snapshot(open_tables(spark, source), store, run.day, run.at)
    return store.partitioned(layouts.PART_STOCK_DAILY).read()


def publish_goods_snapshot(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the run date's finished-goods snapshot, excluding models that cannot be computed."""
    store = create_scratch_store(spark)
    snapshots.publish_goods_snapshot(
        open_tables(spark, source), store, run.day, run.at, run.company, run.sites
    )
    return store.partitioned(layouts.GOODS_STOCK_DAILY).read()


def refresh_current_stock(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the current-stock table after refreshes at the previous month end and on the run date."""
    tables = open_tables(spark, source)
    store = create_scratch_store(spark)
    month_end = run.day.replace(day=1) - timedelta(1)
    current.refresh_current_stock(
        tables, store, month_end, datetime.combine(month_end, CLOSE_OF_BUSINESS)
    )
    current.refresh_current_stock(tables, store, run.day, run.at)
    return store.keyed(layouts.PART_STOCK_CURRENT).read()


def backfill_part_snapshots(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the morning snapshots for the week to date and the three preceding weeks."""
    store = create_scratch_store(spark)
    start_date = run.day - timedelta(days=run.day.weekday(), weeks=3)
    snapshots.backfill_part_snapshots(
        open_tables(spark, source), store, start_date, run.day, run.at
    )
    return store.partitioned(layouts.PART_STOCK_DAILY).read()


def backfill_goods_snapshots(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the daily finished-goods snapshots for the year to date."""
    tables = open_tables(spark, source)
    store = create_scratch_store(spark)
    start_date = run.day.replace(month=1, day=1)
    snapshots.backfill_goods_snapshots(
        tables, store, start_date, run.day, run.at, run.company, run.sites
    )
    return store.partitioned(layouts.GOODS_STOCK_DAILY).read()


def land_part_ledgers(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the ingested extract's row count and quantity per ledger, outcome and booking date."""
    store = create_scratch_store(spark)
    ledgers.land_part_ledgers(open_tables(spark, source), store)
    stored_df = union_all(
        store.partitioned(layouts.PART_LEDGER).read(),
        store.partitioned(layouts.PART_LEDGER_QUARANTINE).read(),
    )
    outcome = ifnull("reason", lit("loaded")).alias("outcome")
    move_date = when(isnull("reason"), parse_ymd("move_ymd")).alias("move_date")
    return aggregate(
        normalize_keys(stored_df),
        ["ledger", outcome, move_date],
        row_count=count("*"),
        qty=total("qty"),
    )


def incremental_ledger_totals(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return monthly totals per part after three loads: up to month start, up to run time, and the rest."""
    tables = open_tables(spark, source)
    store = create_scratch_store(spark)
    for posted_before in (
        datetime.combine(run.day.replace(day=1), time.min),
        run.at,
        None,
    ):
        ledgers.advance_ledger_totals(tables, store, posted_before)
    return store.keyed(layouts.LEDGER_TOTALS).read()


def month_end_close(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return next month's opening balances for the total, warehouse and reject books."""
    store = create_scratch_store(spark)
    ledgers.close_month(open_tables(spark, source), store, run.day)
    return store.partitioned(layouts.CLOSED_OPENINGS).read().drop("division")
