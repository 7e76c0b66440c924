"""Join helpers. Only the bounded hot key list is explicitly broadcast; otherwise Spark decides by size."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    get,
    ifnull,
    least,
    lit,
    sequence,
    struct,
    to_date,
    xxhash64,
)

from bincard.codes import DELIVERY_KEY, SKIPPED_VERSION
from bincard.functions.quantities import null_to_zero
from bincard.operators.aggregates import sum_by
from bincard.operators.cleaning import normalize_keys
from bincard.operators.filters import filter_time_in_run_month, filter_by_codes
from bincard.operators.skew import (
    ROWS_PER_SLICE,
    SALT_COUNT_COLUMN,
    find_hot_key_grids,
    compute_salt,
    with_slices,
)
from bincard.periods import ymd

_ROUTE, _SLICE, _KEY = "_route", "_slice", "_key"

MAX_BROADCAST_KEYS = 50_000


def disable_broadcast_if_large(rows: DataFrame, keys: int) -> DataFrame:
    """Add a sort-merge join hint to ``rows`` if the key count ``keys`` exceeds ``MAX_BROADCAST_KEYS``.

    Spark estimates a Parquet table's size from its compressed files, and a few megabytes can hold
    millions of keys. A broadcast would collect and decompress them all on the driver.
    """
    return rows.hint("merge") if keys > MAX_BROADCAST_KEYS else rows


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed join partition only when both inputs come directly from a shuffle. An
    input that was just grouped or joined on the same keys is not shuffled again, which silently
    disables skew handling and sends all rows of a hot key to one task. Adding a hash of the keys
    to the join condition forces a shuffle on both sides without changing the result.

    Use a plain join when both sides have been reduced to a few rows per key, and
    :func:`join_all` for a left join to a table with an unbounded number of rows per key.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(other.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"{', '.join(mismatched)} must have one type on both sides, or equal values hash apart"
        )
    key_hash = xxhash64(*keys)
    left = rows.withColumn(_ROUTE, key_hash)
    right = other.withColumn(_ROUTE, key_hash)
    return left.join(right, [*keys, _ROUTE], how).drop(_ROUTE)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Run :func:`skew_join` on unaggregated facts, salting the ``hot`` keys from ``skew.find_hot_keys``.

    A hot key's rows are spread across salt buckets, and its rows in ``other`` are replicated to each.
    """
    joined = skew_join(
        _salt_rows(rows, hot), _replicate_across_salts(other, hot), [*keys, _SLICE], how
    )
    return joined.drop(_SLICE, SALT_COUNT_COLUMN)


def _salt_rows(rows: DataFrame, hot: DataFrame) -> DataFrame:
    """Assign each row to one of its key's salt buckets."""
    salt = compute_salt(rows, ifnull(SALT_COUNT_COLUMN, lit(1)))
    return with_slices(rows, hot).withColumn(_SLICE, salt).drop(SALT_COUNT_COLUMN)


def _replicate_across_salts(rows: DataFrame, hot: DataFrame) -> DataFrame:
    """Replicate each row to all of its key's salt buckets, adding the bucket count for hot keys."""
    all_salts = sequence(lit(0), ifnull(SALT_COUNT_COLUMN, lit(1)) - 1)
    return with_slices(rows, hot).withColumn(_SLICE, explode(all_salts))


def join_all(
    rows: DataFrame,
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    unique_tables: Sequence[DataFrame] = (),
    count_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``tables`` (any number of rows per key) and ``unique_tables`` (one row per key).

    All joins share one partitioning, so each input is shuffled at most once. Rows are counted per
    key first; pass ``count_source`` to count a cheaper DataFrame with the same keys as ``rows``.

    Each hot key is salted over a grid with one axis per input. A row is assigned to one bucket on
    its own axis and replicated along the others, so each combination of rows joins in exactly one cell.
    """
    keys, tables = list(keys), [table.dropna(subset=keys) for table in tables]
    hot = find_hot_key_grids([count_source or rows, *tables], struct(*keys).alias(_KEY))
    if hot is None:
        return reduce(
            lambda left, right: left.join(right, keys, "left"),
            [*unique_tables, *tables],
            rows,
        )

    joined = _assign_grid_cells(rows, keys, hot, 0)
    for table in unique_tables:
        joined = joined.join(
            _assign_grid_cells(table, keys, hot, None).drop(SALT_COUNT_COLUMN),
            [*keys, _SLICE],
            "left",
        )
    for axis, table in enumerate(tables, start=1):
        salted = (
            _assign_grid_cells(table, keys, hot, axis)
            .drop(SALT_COUNT_COLUMN)
            .withColumn("_found", lit(True))
        )
        # A key with multiple buckets on this axis has a match in some cell, so drop unmatched rows from empty cells.
        keep_row = col("_found") | (ifnull(get(SALT_COUNT_COLUMN, axis), lit(1)) == 1)
        joined = (
            joined.join(salted, [*keys, _SLICE], "left").where(keep_row).drop("_found")
        )
    return joined.drop(_SLICE, SALT_COUNT_COLUMN)


def _assign_grid_cells(
    rows: DataFrame, keys: Sequence[str], hot: DataFrame, axis: int | None
) -> DataFrame:
    """Salt rows on ``axis`` and replicate them along the other axes (all if None). Non-hot keys have one cell."""

    def count_cells(sizes: Column) -> Column:
        return ifnull(
            aggregate(sizes, lit(1).cast("long"), lambda acc, x: acc * x), lit(1)
        )

    axis_size = lit(1) if axis is None else ifnull(get(SALT_COUNT_COLUMN, axis), lit(1))
    stride = count_cells(F.slice(SALT_COUNT_COLUMN, 1, axis or 0))
    replica = col(_SLICE)
    return (
        with_slices(rows.withColumn(_KEY, struct(*keys)), hot)
        .withColumn(
            _SLICE,
            explode(
                sequence(
                    lit(0),
                    (count_cells(col(SALT_COUNT_COLUMN)) / axis_size).cast("long") - 1,
                )
            ),
        )
        .withColumn(
            _SLICE,
            (replica - replica % stride) * axis_size
            + compute_salt(rows, axis_size) * stride
            + replica % stride,
        )
        .drop(_KEY)
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its ``count_col`` value, which must be positive. Large counts are split across tasks."""
    chunk_start = explode(sequence(lit(0), col(count_col) - 1, lit(ROWS_PER_SLICE)))
    chunks = rows.withColumn("_first", chunk_start).hint("rebalance")
    copies = explode(
        sequence(lit(1), least(col(count_col) - col("_first"), lit(ROWS_PER_SLICE)))
    )
    return chunks.withColumn("_copy", copies).drop(count_col, "_first", "_copy")


def attach_movements(
    openings: DataFrame, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join movement totals to opening balances, filling missing totals with 0.

    Keys that have movements but no opening balance are excluded.
    """
    measures = [name for name in totals.columns if name not in keys]
    return skew_join(openings, totals, keys).withColumns(
        {name: null_to_zero(name) for name in measures}
    )


def attach_lookups(
    rows: DataFrame, lookups: Iterable[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Left-join each ``(table, keys)`` in order. Duplicate lookup keys produce one row per match."""
    for keys, lookup_group in groupby(lookups, key=lambda entry: tuple(entry[1])):
        rows = join_all(rows, [table for table, _ in lookup_group], keys)
    return rows


def usable_versions(units: DataFrame) -> DataFrame:
    """Filter out skipped unit versions and normalize the keys."""
    return normalize_keys(
        filter_by_codes(units, {}, exclude={"version_flag": [SKIPPED_VERSION]})
    )


def valid_versions(units: DataFrame, run_date: date) -> DataFrame:
    """Return unit versions valid for the entire month to date. A unit that changes in that period has none."""
    covers_period = (col("start_ymd") <= ymd(run_date.replace(day=1))) & (
        col("end_ymd") > ymd(run_date)
    )
    return usable_versions(units).where(covers_period).drop("version_flag")


def attach_valid_version(
    rows: DataFrame, units: DataFrame, run_date: date
) -> DataFrame:
    """Left-join each part's :func:`valid_versions`. Overlapping versions produce one row per version."""
    return expand_lines(rows, valid_versions(units, run_date), ["part_no"])


def attach_delivery_header(
    items: DataFrame, headers: DataFrame, company: str, run_date: date
) -> DataFrame:
    """Inner-join delivery lines to the company's delivery headers that are due in the run month.

    A delivery's headers are grouped by ``delivery_date`` and ``updated_date``, with the row count
    in ``headers``. Weighting by that column counts a line once per header while avoiding join
    fan-out from duplicate headers.
    """
    due = normalize_keys(
        filter_time_in_run_month(
            filter_by_codes(headers, {"company": [company]}), "delivery_at", run_date
        )
    )
    date_cols = [
        to_date("delivery_at").alias("delivery_date"),
        to_date("updated_at").alias("updated_date"),
    ]
    header_counts = due.groupBy(*DELIVERY_KEY, *date_cols).agg(
        count("*").alias("headers")
    )
    return skew_join(items, header_counts, DELIVERY_KEY, "inner")


def expand_lines(
    headers: DataFrame, lines: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per header and line, keeping headers without lines (left join)."""
    return join_all(headers, [lines], keys)


def sum_per_model(models: DataFrame, facts: DataFrame, measure: str) -> DataFrame:
    """Add the per-model sum of ``measure`` to each model row, or 0 if the model has no facts."""
    totals = sum_by(facts, ["model"], [measure])
    return attach_movements(models, totals, ["model"]).select(*models.columns, measure)


def split_by_existence(
    updates: DataFrame, current: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``updates`` into rows whose key exists in ``current`` and rows whose key is new."""
    existing_keys = current.select(*keys).distinct()
    return skew_join(updates, existing_keys, keys, "left_semi"), skew_join(
        updates, existing_keys, keys, "left_anti"
    )
