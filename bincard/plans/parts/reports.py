"""Component inventory reports as of the run date."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from bincard.codes import PART_KEY
from bincard.functions import labels
from bincard.operators import aggregates, joins
from bincard.operators.cleaning import normalize_keys
from bincard.periods import Period
from bincard.plans.part_ledger import listed_parts
from bincard.plans.parts import balances, current, position, stored_queries, vendors
from bincard.run import STANDARD_RUN, Run
from bincard.sources.tables import Tables, open_tables


def part_stock_position(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the 30-column stock position of every part."""
    return position.part_stock_position(open_tables(spark, source), run.day)


def part_descriptions(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Look up each part's descriptions by part number only, and flag whether it has a master row."""
    return position.part_descriptions(open_tables(spark, source), run.day)


def part_balances(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return each part's month-to-date receipts, issues and balance."""
    return balances.part_balances(open_tables(spark, source), run.day)


def receipt_totals(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return each part's month-to-date receipts and rejects returned to the vendor."""
    return balances.receipt_totals(open_tables(spark, source), run.day)


def issue_totals(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return each part's month-to-date issues and rejects returned from the production line."""
    return balances.issue_totals(open_tables(spark, source), run.day)


def reject_balances(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return each part's balance of rejected stock."""
    return balances.reject_balances(open_tables(spark, source), run.day)


def warehouse_balances(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the balance per part and warehouse."""
    return balances.warehouse_balances(open_tables(spark, source), run.day)


def warehouse_pivot(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Pivot each part's balances into one column per warehouse."""
    return aggregates.pivot_by_warehouse(
        balances.warehouse_balances(open_tables(spark, source), run.day)
    )


def part_status(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Classify each part master row as obsolete, dead stock, stopped or in use."""
    master_df = normalize_keys(open_tables(spark, source)["part_master"])
    status = labels.part_status("status_code", "stop_ymd", run.day)
    return master_df.select(*PART_KEY, status.alias("part_status"))


def attach_valid_version(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Join each part to the unit of measure that has been valid all month."""
    tables = open_tables(spark, source)
    parts_df = listed_parts(tables, Period.month_of(run.day)).select(*PART_KEY)
    return joins.attach_valid_version(parts_df, tables["part_units"], run.day)


def primary_vendor(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return each part's primary vendor and that vendor's abbreviated name."""
    tables = open_tables(spark, source)
    shares_df = tables["supplier_shares"]
    part_vendors_df = vendors.primary_vendor(
        listed_parts(tables, Period.month_of(run.day)), shares_df, run.day
    )
    return vendors.vendor_name(part_vendors_df, shares_df).select(
        *PART_KEY, "division", "vendor_code", "vendor_abbr"
    )


def vendor_name(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the active supplier shares with the canonical vendor name used by all reports."""
    shares_df = open_tables(spark, source)["supplier_shares"]
    active_df = vendors.shares_on(shares_df, run.day).select(
        "division", "vendor_code", "part_no", "ratio"
    )
    return vendors.vendor_name(active_df, shares_df)


def split_by_existence(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Preview the rows a refresh would update, insert or keep in the previous month-end snapshot."""
    tables = open_tables(spark, source)
    snapshot_df = current.current_stock(tables, run.day.replace(day=1) - timedelta(1))
    return current.refresh_preview(snapshot_df, current.current_stock(tables, run.day))


def bound_query(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return part balances on the run date from the stored query, binding the period as named parameters."""
    parameters = stored_queries.period_parameters(Period.month_to_date(run.day))
    return stored_queries.period_balances(
        open_tables(spark, source), [parameters]
    ).drop("set_no")


def bound_period_balances(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return part balances at each month end of the quarter to date and on the run date.

    All periods use the same stored query. A final parameter set puts a SQL injection payload in
    ``ym`` as a negative control: it matches no rows as long as parameters are bound as values.
    """
    month_starts = Period(run.quarter.first, run.day).month_starts
    periods = [
        Period(start, min(Period.month_of(start).last, run.day))
        for start in month_starts
    ]
    parameter_sets = [stored_queries.period_parameters(period) for period in periods]
    injection_parameters = parameter_sets[-1] | {
        "ym": parameter_sets[-1]["ym"] + "' OR '1'='1"
    }
    return stored_queries.period_balances(
        open_tables(spark, source), [*parameter_sets, injection_parameters]
    )
