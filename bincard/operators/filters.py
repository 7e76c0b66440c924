"""Row filters that handle space-padded values while preserving predicate pushdown.

Source strings may be padded, so the exact predicate uses ``trim(column)``, which supports neither
Parquet pushdown nor partition pruning. Each string filter therefore adds a slightly broader
prefilter on the raw column, which Spark pushes down to skip files, row groups and partitions.
"""

import operator
from collections.abc import Collection, Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, trim

from bincard.codes import EXPORT_PREFIX
from bincard.functions.dates import timestamp_ntz_literal
from bincard.periods import Period, ym, ymd

Codes = Mapping[str, Collection[str]]
MATCH_ALL = "%"


def has_code(name: str, codes: Collection[str]) -> Column:
    """Check whether the trimmed column value is in ``codes``."""
    if isinstance(codes, str):
        raise TypeError(
            f"the codes for {name} must be a collection, not the single text {codes!r}"
        )
    return _trimmed_range_prefilter(name, [(code, code) for code in codes]) & trim(
        name
    ).isin(*codes)


def filter_by_codes(
    df: DataFrame, include: Codes, exclude: Codes | None = None
) -> DataFrame:
    """Keep rows where each named column matches one of its ``include`` codes and none of its ``exclude`` codes.

    Null values fail both the include and the exclude predicates.
    """
    predicates = [has_code(name, codes) for name, codes in include.items()]
    predicates += [
        isnotnull(name) & ~trim(name).isin(*codes)
        for name, codes in (exclude or {}).items()
    ]
    return df.where(reduce(operator.and_, predicates)) if predicates else df


def filter_ym_in_period(df: DataFrame, period: Period) -> DataFrame:
    """Keep rows of a monthly table whose ``ym`` month overlaps the period."""
    return filter_by_codes(df, {"ym": [ym(start) for start in period.month_starts]})


def filter_ym_in_run_month(df: DataFrame, run_date: date) -> DataFrame:
    """Keep rows of a monthly table that belong to the run month."""
    return filter_ym_in_period(df, Period.month_of(run_date))


def ymd_period_prefilter(ymd_column: str, period: Period) -> Column:
    """Build a pushdown predicate that matches a superset of the rows kept by :func:`filter_ymd_in_period`."""
    return _trimmed_range_prefilter(ymd_column, [(ymd(period.first), ymd(period.last))])


def filter_ymd_in_period(df: DataFrame, ymd_column: str, period: Period) -> DataFrame:
    """Keep rows whose date string falls lexicographically within the period, even if it is malformed."""
    in_period = trim(ymd_column).between(ymd(period.first), ymd(period.last))
    return df.where(ymd_period_prefilter(ymd_column, period) & in_period)


def month_to_date(df: DataFrame, ymd_column: str, run_date: date) -> DataFrame:
    """Keep rows dated from the first of the run month through the run date."""
    return filter_ymd_in_period(df, ymd_column, Period.month_to_date(run_date))


def filter_as_of(df: DataFrame, time_column: str, run_date: date) -> DataFrame:
    """Keep rows with a timestamp on or before the run date."""
    return df.where(col(time_column) < timestamp_ntz_literal(run_date + timedelta(1)))


def filter_time_in_period(df: DataFrame, time_column: str, period: Period) -> DataFrame:
    """Keep rows with a timestamp within the period, including all of its last day."""
    return filter_as_of(
        df.where(col(time_column) >= timestamp_ntz_literal(period.first)),
        time_column,
        period.last,
    )


def filter_time_in_run_month(
    df: DataFrame, time_column: str, run_date: date
) -> DataFrame:
    """Keep rows with a timestamp in the run month, including days after the run date."""
    return filter_time_in_period(df, time_column, Period.month_of(run_date))


def keys_match(patterns: Mapping[str, str]) -> Column:
    """Check whether each trimmed column matches its LIKE pattern, with ``%`` and ``_`` as wildcards.

    Nulls and blank part numbers never match. Other blank keys are treated as regular values.
    """
    predicates = [
        (
            isnotnull(name)
            if pattern == MATCH_ALL
            else trim(name).like(pattern.replace("\\", "\\\\"))
        )
        for name, pattern in patterns.items()
    ]
    if "part_no" in patterns:
        predicates.append(trim("part_no") != "")
    return reduce(operator.and_, predicates)


def filter_by_key_patterns(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Keep rows whose key columns match the patterns; see :func:`keys_match`."""
    return df.where(keys_match(patterns))


def filter_export_invoices(df: DataFrame, prefix: str = EXPORT_PREFIX) -> DataFrame:
    """Keep rows whose trimmed invoice number starts with the export prefix."""
    raw = col("invoice_no")
    return df.where(
        (raw.startswith(" ") | raw.startswith(prefix)) & trim(raw).startswith(prefix)
    )


def filter_nonzero_balances(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null, nonzero balance, including negative balances."""
    return df.where("balance <> 0")


def _trimmed_range_prefilter(name: str, ranges: Collection[tuple[str, str]]) -> Column:
    """Build a pushdown predicate that matches at least every value whose trimmed form is in one of the ranges.

    A space sorts before "0", so a value with leading spaces sorts below "0", and a value with
    trailing spaces sorts below its trimmed form followed by "0".
    """
    raw = col(name)
    return reduce(
        operator.or_,
        [raw.between(_prefix_lower_bound(low), high + "0") for low, high in ranges],
        raw < "0",
    )


def _prefix_lower_bound(prefix: str) -> str:
    """Return a lower bound for all strings that start with ``prefix``.

    The prefix itself is not a safe bound: databases pad the shorter value with spaces when
    comparing, so the prefix sorts after the same prefix followed by a tab.
    """
    return prefix and f"{prefix[:-1]}{chr(ord(prefix[-1]) - 1)}~"
