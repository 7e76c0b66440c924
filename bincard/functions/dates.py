"""Conversions between ledger date strings and dates. All are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    datediff,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    lpad,
    month,
    trunc,
    unix_date,
    when,
    year,
)

from bincard.functions import ColumnOrName, as_column

# Matches valid Gregorian yyyyMMdd dates in the years 1 to 9999. A regex match followed by
# arithmetic is several times faster than Spark's date parser, which throws for every invalid row.
_ANY_YEAR_DAY = "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_MULTIPLE_OF_FOUR = "(?:[02468][048]|[13579][26])"
_LEAP_YEAR = f"[0-9][0-9](?!00){_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
VALID_DATE_PATTERN = (
    rf"\A(?!0000)(?:[0-9]{{4}}(?:{_ANY_YEAR_DAY})|(?:{_LEAP_YEAR})0229)\z"
)


def is_valid_date(ymd: ColumnOrName) -> Column:
    return as_column(ymd).rlike(VALID_DATE_PATTERN)


def parse_ymd(ymd: ColumnOrName) -> Column:
    """Parse an already validated ``yyyyMMdd`` string. Invalid input silently gives an undefined result."""
    ymd_int = as_column(ymd).try_cast("int")
    return _make_date((ymd_int / 100).cast("int"), ymd_int % 100)


def real_date(ymd: ColumnOrName) -> Column:
    """Parse a ``yyyyMMdd`` string, returning null for invalid dates such as ``20240230``."""
    return when(is_valid_date(ymd), parse_ymd(ymd))


def first_valid_date_on_or_after(ymd: str) -> Column:
    """Return the first valid date sorting at or after string column ``ymd``, which must sort within a month.

    The stock jobs compare dates as strings, so this is the first run date whose balance includes a
    movement, even if its date is malformed: ``2024031`` is included from 10 March.
    """
    tens, ones = (f"(ascii(substr(`{ymd}`, {pos}, 1)) - ascii('0'))" for pos in (7, 8))
    day_expr = (
        f"10 * {tens} + greatest(0, least(10, {ones} + int(length(`{ymd}`) > 8)))"
    )
    return _make_date(expr(f"try_cast(substr(`{ymd}`, 1, 6) AS int)"), expr(day_expr))


def _make_date(year_month: Column, day: Column) -> Column:
    """Build a date from a ``yyyyMM`` integer and a day of the month."""
    epoch_months = (
        (year_month / 100).cast("int") * 12 + year_month % 100 - (1970 * 12 + 1)
    )
    return date_add(add_months(lit(date(1970, 1, 1)), epoch_months), day - 1)


def as_date(col: ColumnOrName) -> Column:
    return as_column(col).cast("date")


def month_of(col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_date(col), "month")


def week_start(col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(as_date(col), "week")


def parse_ym(ym: ColumnOrName) -> Column:
    """Parse an already validated ``yyyyMM`` string as the first day of that month."""
    return _make_date(as_column(ym).try_cast("int"), lit(1))


def day_key(col: ColumnOrName) -> Column:
    """Convert a date or timestamp to a ``yyyyMMdd`` integer."""
    day = as_date(col)
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def format_ymd(col: ColumnOrName) -> Column:
    return lpad(day_key(col).cast("string"), 8, "0")


def format_ym(col: ColumnOrName) -> Column:
    return format_ymd(col).substr(1, 6)


def format_iso_date(col: ColumnOrName) -> Column:
    return as_date(col).cast("string")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. A date is treated as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def days_since(origin: date, day: ColumnOrName) -> Column:
    return datediff(day, lit(origin))


def weeks_since(origin: date, day: ColumnOrName) -> Column:
    return floor(days_since(origin, day) / 7).cast("int")


def epoch_hours(col: ColumnOrName) -> Column:
    """Return whole hours since the Unix epoch, for use as an ordered hourly bucket."""
    return unix_date(as_date(col)) * 24 + hour(col)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed between two ``TIMESTAMP_NTZ`` values, rounded down."""
    return floor((as_column(end) - as_column(start)).cast("decimal(18,6)")).cast(
        "bigint"
    )
