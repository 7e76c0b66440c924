"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from bincard.operators.aggregates import aggregate

SAMPLING_BUCKET_BITS = 12


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], rate_denominator: int, seed: int
) -> DataFrame:
    """Uniformly sample ``1 / rate_denominator`` of each stratum, rounded up. Rows must be distinct.

    Adds ``stratum_rows`` and ``stratum_draws``. The rows with the lowest hashes are selected, so the
    sample depends only on the data and the seed. Rows are first counted per hash bucket; only
    buckets containing selected rows are sorted, each independently.
    """
    hashed = rows.withColumn("_ticket", xxhash64(lit(seed), *rows.columns))
    hashed = hashed.withColumn("_lot", shiftright("_ticket", 64 - SAMPLING_BUCKET_BITS))

    stratum_window = Window.partitionBy(*strata)
    preceding_count = F.sum("_rows").over(stratum_window.orderBy("_lot")) - col("_rows")
    selected_buckets = (
        aggregate(hashed, [*strata, "_lot"], _rows=count("*"))
        .withColumn("stratum_rows", F.sum("_rows").over(stratum_window))
        .withColumn(
            "stratum_draws",
            expr(f"(stratum_rows + {rate_denominator - 1}) DIV {rate_denominator}"),
        )
        .withColumn("_left", col("stratum_draws") - preceding_count)
        .where("_left > 0")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*strata, "_lot").orderBy("_ticket", *rows.columns)
    )
    return (
        hashed.join(selected_buckets, [*strata, "_lot"])
        .withColumn("_place", rank_in_bucket)
        .where("_place <= _left")
        .select(*rows.columns, "stratum_rows", "stratum_draws")
    )
