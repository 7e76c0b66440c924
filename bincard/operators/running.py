"""Running totals and order statistics over groups of any size."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    desc,
    floor,
    isnotnull,
    lit,
    log1p,
    when,
)

from bincard.functions import ColumnOrName, as_column
from bincard.operators.aggregates import aggregate
from bincard.operators.skew import SALT_COUNT_COLUMN, filter_hot_keys, with_slices

AggregateSpec = tuple[Callable[[str], Column], ColumnOrName]

# Adjacent log-scale buckets in the median search differ by about 0.4 percent.
BANDS_PER_LOG_UNIT = 256


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    inclusive: bool = True,
    hot: DataFrame | None = None,
    **agg_specs: AggregateSpec,
) -> DataFrame:
    """Add running aggregates per key without processing an entire key in one task.

    A plain window sorts all rows of a key in one task. Here each key is subpartitioned by ``blocks``,
    which must be non-decreasing in ``order`` (such as the hour of a timestamp). A small window over
    the per-block aggregates gives each block its starting offset from the preceding blocks.
    If ``hot`` is given (see ``skew.find_hot_keys``), only those keys are split and pre-aggregated.

    Each keyword maps a new column name to ``(aggregate, value)``. The aggregate must be able to
    merge its own partial results: ``F.sum``, ``F.min``, ``F.max`` or ``F.bit_xor``. The current row
    is included only if ``inclusive`` is true.
    """
    block_cols = {
        f"_block{index}": as_column(block) for index, block in enumerate(blocks)
    }
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in agg_specs.items()}
    staged = split_rows = rows.withColumns(
        block_cols | {name: as_column(value) for name, (_, value) in agg_specs.items()}
    )
    if hot is not None:
        hot_block_cols = {
            name: when(isnotnull(SALT_COUNT_COLUMN), col(name)) for name in block_cols
        }
        staged, split_rows = with_slices(staged, hot).withColumns(hot_block_cols).drop(
            SALT_COUNT_COLUMN
        ), filter_hot_keys(staged, hot)

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*block_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        aggregate(split_rows, [*keys, *block_cols], **agg_exprs)
        .withColumns(
            {name: value.over(preceding_window) for name, value in agg_exprs.items()}
        )
        .where(reduce(operator.or_, map(isnotnull, agg_specs)))
        .withColumn("_carried", lit(True))
    )
    block_window = (
        Window.partitionBy(*keys, *block_cols)
        .orderBy(asc_nulls_last("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        staged.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns(
            {name: value.over(block_window) for name, value in agg_exprs.items()}
        )
        .where("_carried IS NULL")
        .drop("_carried", *block_cols)
    )


def lower_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the exact lower median per key of non-negative values with frequencies in ``weight_col``.

    Values are first counted in narrow log-scale buckets. Only the bucket containing the median is
    sorted, so no task has to process all values of a key.
    """
    bucket = floor(log1p(value_col) * BANDS_PER_LOG_UNIT)
    bucketed = histogram.select(*keys, value_col, weight_col, bucket.alias("_band"))
    key_window = Window.partitionBy(*keys)
    median_rank = ceil(F.sum("_rows").over(key_window) / 2)
    preceding_count = F.sum("_rows").over(key_window.orderBy("_band")) - col("_rows")
    median_bucket = (
        aggregate(bucketed, [*keys, "_band"], _rows=F.sum(weight_col))
        .withColumn("_place", median_rank - preceding_count)
        .where("_place BETWEEN 1 AND _rows")
    )
    bucket_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(median_bucket, [*keys, "_band"])
        .withColumn("_reached", F.sum(weight_col).over(bucket_window))
        .where(f"_place BETWEEN _reached - `{weight_col}` + 1 AND _reached")
        .select(*keys, col(value_col).alias(output_col))
    )


def weight_above(rows: DataFrame, score_col: str, weight: ColumnOrName) -> DataFrame:
    """Add ``weight_above``, the total weight of rows with a strictly higher score, and ``weight_total``.

    The distinct scores are sorted in a single task, so ``score_col`` should have low cardinality,
    such as a rounded logarithm or a count (counts summing to n have at most sqrt(2n) distinct values).
    """
    score_weights = aggregate(rows, [score_col], _weight=F.sum(weight))
    cumulative_weights = score_weights.select(
        score_col,
        (F.sum("_weight").over(Window.orderBy(desc(score_col))) - col("_weight")).alias(
            "weight_above"
        ),
        F.sum("_weight").over(Window.partitionBy()).alias("weight_total"),
    )
    return rows.join(cumulative_weights, score_col, "left")
