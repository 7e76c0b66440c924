"""Grouping, sorting and set operations. All aggregates use partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, grouping_id, lit, spark_partition_id, when

from bincard.codes import EXTRA, ISSUE, PART_KEY, WAREHOUSE_COLUMNS
from bincard.functions.dates import as_date, format_ymd
from bincard.functions.quantities import total_or_null


def aggregate(
    rows: DataFrame, keys: Sequence[str | Column], /, **measures: Column
) -> DataFrame:
    """Group by ``keys`` and alias each aggregate with its keyword argument name."""
    return rows.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def sum_by(
    rows: DataFrame, keys: Sequence[str | Column], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure per key, returning null if all its values are null."""
    return aggregate(rows, keys, **{name: total_or_null(name) for name in measures})


def sum_by_day(
    rows: DataFrame,
    time_column: str,
    keys: Sequence[str],
    measures: Sequence[str],
    day: str = "ymd",
) -> DataFrame:
    """Apply :func:`sum_by` per key and calendar day, formatting the ``day`` column as ``yyyyMMdd``."""
    return sum_by(rows, [as_date(time_column).alias(day), *keys], measures).withColumn(
        day, format_ymd(day)
    )


def warehouse_columns(
    columns_by_code: Mapping[str, str] = WAREHOUSE_COLUMNS,
) -> dict[str, Column]:
    """Build one sum of ``balance`` per warehouse; the sum is null if the warehouse has no balance."""
    return {
        name: total_or_null("balance", f"warehouse = {code!r}")
        for code, name in columns_by_code.items()
    }


def pivot_by_warehouse(
    balances: DataFrame, columns_by_code: Mapping[str, str] = WAREHOUSE_COLUMNS
) -> DataFrame:
    """Pivot to one row per part and one column per warehouse code. Uses one shuffle; ``pivot`` needs two."""
    return aggregate(balances, PART_KEY, **warehouse_columns(columns_by_code))


def subtotals(
    rows: DataFrame, levels: Mapping[str, Sequence[str]], /, **measures: Column
) -> DataFrame:
    """Aggregate over grouping sets; ``levels`` maps each level name to its grouping columns.

    The ``level`` column distinguishes rollup nulls from null grouping keys.
    """
    keys = list(
        dict.fromkeys(name for level_keys in levels.values() for name in level_keys)
    )
    labels = [
        when(grouping_id() == _grouping_id(keys, level_keys), name)
        for name, level_keys in levels.items()
    ]
    columns = {"level": coalesce(*labels), **measures}
    grouped = rows.groupingSets(
        [list(level_keys) for level_keys in levels.values()], *keys
    )
    totals = grouped.agg(*(column.alias(name) for name, column in columns.items()))
    return totals.select("level", *keys, *measures)


def _grouping_id(keys: Sequence[str], level_keys: Sequence[str]) -> int:
    return sum(
        1 << bit for bit, name in enumerate(reversed(keys)) if name not in level_keys
    )


def distinct_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, treating nulls as equal."""
    return rows.select(*columns).distinct()


def sort_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort rows in ascending order with nulls first. The order of ties is unspecified.

    The source partition ID is used as a tiebreaker so that a skewed value is spread across
    multiple range partitions, even if its rows are exact duplicates.
    """
    return (
        rows.withColumn("_origin", spark_partition_id())
        .orderBy(*columns, "_origin")
        .drop("_origin")
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_ledgers(issues: DataFrame, issues_extra: DataFrame) -> DataFrame:
    """Union the two issue ledgers, adding a ``ledger`` column that identifies each row's source."""
    ledgers = {ISSUE: issues, EXTRA: issues_extra}
    return union_all(
        *(rows.withColumn("ledger", lit(name)) for name, rows in ledgers.items())
    )
