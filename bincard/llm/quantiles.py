"""Mergeable quantile sketches as plain tables (DDSketch: Masson, Rim and Lee, 2019).

A sketch counts non-negative values in buckets whose bounds grow geometrically, so a quantile can be
estimated to within ``RELATIVE_ERROR`` from at most a few thousand rows. Merging sums the counts, so
it is exact and does not depend on partitioning or task retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log, when

RELATIVE_ERROR = 0.005
# Smaller values are treated as 0.
MIN_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of each group's non-null values, as ``(*keys, bucket, weight)`` rows."""
    bucket_index = floor(
        log(col(value_col) / MIN_VALUE) / math.log(_BUCKET_GROWTH_FACTOR)
    )
    bucket = (
        when(col(value_col) >= MIN_VALUE, bucket_index).otherwise(-1).alias("bucket")
    )
    return (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, bucket)
        .agg(count("*").alias("weight"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple batches into one sketch per value of ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Merge sketches by ``keys`` and return each group's total ``weight`` and one column per named quantile."""
    window = Window.partitionBy(*keys)
    cdf = merge(sketches, keys).withColumn(
        "share",
        F.sum("weight").over(window.orderBy("bucket")) / F.sum("weight").over(window),
    )
    bucket_estimate = (
        MIN_VALUE * (1 + RELATIVE_ERROR) * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket")
    )
    value = when(col("bucket") >= 0, bucket_estimate).otherwise(0.0)
    return cdf.groupBy(*keys).agg(
        F.sum("weight").alias("weight"),
        *(
            F.min(when(col("share") >= prob, value)).alias(name)
            for name, prob in probabilities.items()
        ),
    )
