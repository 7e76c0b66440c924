"""Data cleaning: trimming, numeric conversion, code padding, date keys, audit columns and rejected rows."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    expr,
    isnotnull,
    isnull,
    last_day,
    lit,
    when,
)

from bincard.functions.dates import (
    day_key,
    format_iso_date,
    timestamp_ntz_literal,
    real_date,
    format_ym,
)
from bincard.functions.numbers import pad_integer

REASON_COLUMN = "reason"


def normalize_keys(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim spaces from ``columns`` (all string columns by default). Empty strings stay distinct from null."""
    trim_columns = (
        [name for name, dtype in df.dtypes if dtype == "string"]
        if columns is None
        else columns
    )
    return df.withColumns({name: expr(f"trim(`{name}`)") for name in trim_columns})


def clean_numbers(
    df: DataFrame, conversions: Mapping[str, tuple[str, Callable[[str], Column]]]
) -> DataFrame:
    """Add a column for each ``name: (source column, conversion)`` entry; see ``functions.numbers``."""
    return df.withColumns(
        {name: convert(source) for name, (source, convert) in conversions.items()}
    )


def pad_codes(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Zero-pad integer codes to each column's given width, leaving other codes unchanged."""
    return df.withColumns(
        {name: pad_integer(name, width) for name, width in widths.items()}
    )


def add_date_keys(
    df: DataFrame, ymd_column: str, date_column: str = "move_date"
) -> DataFrame:
    """Parse a date string into ``date_column``, ``iso_day``, ``ym`` and ``day_key``; all null if it is invalid."""
    return df.withColumn(date_column, real_date(ymd_column)).withColumns(
        {
            "iso_day": format_iso_date(date_column),
            "ym": format_ym(date_column),
            "day_key": day_key(date_column),
        }
    )


def add_month_bounds(df: DataFrame, ym_column: str) -> DataFrame:
    """Add ``month_start``, ``month_end`` and ``days_in_month``; all null if the month is invalid."""
    month_end = last_day("month_start")
    with_month_start = df.withColumn(
        "month_start", real_date(concat(ym_column, lit("01")))
    )
    return with_month_start.withColumns(
        {"month_end": month_end, "days_in_month": dayofmonth(month_end)}
    )


def add_constant_columns(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Add constant columns. A ``datetime`` becomes a timestamp without time zone."""
    return df.withColumns(
        {
            name: (
                timestamp_ntz_literal(value)
                if isinstance(value, datetime)
                else lit(value)
            )
            for name, value in constants.items()
        }
    )


def first_reason(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first matching rule, or null if none match."""
    return coalesce(
        *(when(condition, name) for name, condition in rules.items()),
        lit(None).cast("string"),
    )


def split_rejects(
    df: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected rows. Rejected rows get the first matching rule's name as their ``reason``."""
    flagged = df.withColumn(REASON_COLUMN, first_reason(rules))
    return flagged.where(isnull(REASON_COLUMN)).drop(REASON_COLUMN), flagged.where(
        isnotnull(REASON_COLUMN)
    )
