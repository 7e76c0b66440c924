"""Hot key detection and salting for keys with too many rows for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    pmod,
    spark_partition_id,
    transform,
    xxhash64,
)

from bincard.operators.aggregates import aggregate, union_all
from bincard.scratch import materialize

SALT_COUNT_COLUMN = "_slices"

# A key is hot above this row count and is split into salt buckets of about this size.
ROWS_PER_SLICE = 20_000
MAX_SALT_BUCKETS = 8_192
# Cap the hot key list so it is safe to broadcast. Any key excluded by the cap accounts for
# less than 1/50,000 of the rows.
MAX_HOT_KEYS = 50_000


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the hot keys and their salt bucket counts, weighting each row by the ``weight`` column if given.

    The list affects only how work is distributed, never the results.
    """
    key_counts = aggregate(rows, keys, _rows=F.sum(weight) if weight else count("*"))
    return _top_hot_keys(key_counts, keys).select(
        *keys, _salt_bucket_count(col("_rows")).alias(SALT_COUNT_COLUMN)
    )


def find_hot_key_grids(tables: Sequence[DataFrame], key: Column) -> DataFrame | None:
    """Return the keys that are hot in any table, with a salt bucket count per table, or None if there are none."""
    tagged = union_all(
        *(
            table.select(key, lit(axis).alias("_axis"))
            for axis, table in enumerate(tables)
        )
    )
    row_counts = array(*(count_if(col("_axis") == axis) for axis in range(len(tables))))
    keys = tagged.columns[:1]
    hot_keys = _top_hot_keys(
        aggregate(tagged, keys, _sizes=row_counts, _rows=array_max(row_counts)), keys
    )
    if hot_keys.isEmpty():
        return None
    return materialize(
        hot_keys.select(
            *keys, transform("_sizes", _salt_bucket_count).alias(SALT_COUNT_COLUMN)
        )
    )


def compute_salt(rows: DataFrame, num_buckets: Column) -> Column:
    """Compute a salt from the partition ID (spreads duplicates) and row values (spread rows within a partition)."""
    hashable_cols = [rows[name] for name, dtype in rows.dtypes if "map<" not in dtype]
    return pmod(xxhash64(spark_partition_id(), *hashable_cols), num_buckets).cast("int")


def _top_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        key_counts.where(f"_rows > {ROWS_PER_SLICE}")
        .orderBy(desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS)
    )


def _salt_bucket_count(rows: Column) -> Column:
    return least(
        greatest(ceil(rows / ROWS_PER_SLICE), lit(1)), lit(MAX_SALT_BUCKETS)
    ).cast("int")


def with_slices(rows: DataFrame, hot: DataFrame) -> DataFrame:
    """Add each row's salt bucket count from :func:`find_hot_keys`, or null if its key is not hot."""
    return rows.join(broadcast(hot), _key_columns(hot), "left").select(
        *rows.columns, SALT_COUNT_COLUMN
    )


def filter_hot_keys(rows: DataFrame, hot: DataFrame) -> DataFrame:
    return rows.join(broadcast(hot), _key_columns(hot), "left_semi")


def _key_columns(hot: DataFrame) -> list[str]:
    return [name for name in hot.columns if name != SALT_COUNT_COLUMN]
