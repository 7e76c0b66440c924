"""Single-pass approximate ledger profiling. Only fixed-size sketches are shuffled, never the raw keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from bincard.functions.dates import seconds_between, week_start
from bincard.operators.aggregates import aggregate, subtotals
from bincard.plans.part_ledger import HAS_KEY, movements, filter_valid_dates
from bincard.sources.tables import TableMap

# 2^14 registers give a standard error of about 0.8 percent; small groups are counted almost exactly.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
DELAY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
# With this many counters, the error in a part's count is at most 0.03 percent of the ledger's rows.
FREQUENT_COUNTERS = 10_000
# Pre-aggregate frequency sketches into this many groups, so no task merges a sketch from every input split.
MERGE_GROUPS = 256


def approx_active_parts(tables: TableMap) -> DataFrame:
    """Estimate the distinct parts moved per warehouse and week, per warehouse, per week and overall.

    Subtotals merge the warehouse-week HyperLogLog sketches, so the ledger is read and hashed once.
    """
    weekly_sketches = aggregate(
        filter_valid_dates(
            movements(tables).where(f"{HAS_KEY} AND warehouse IS NOT NULL")
        ),
        ["warehouse", week_start("move_date").alias("week_start")],
        row_count=count("*"),
        sketch=hll_sketch_agg(xxhash64("part_no", "cm"), DISTINCT_SKETCH_BITS),
    )
    return subtotals(
        weekly_sketches,
        {
            "warehouse_week": ["warehouse", "week_start"],
            "warehouse": ["warehouse"],
            "week": ["week_start"],
            "all": [],
        },
        row_count=F.sum("row_count"),
        active_keys=hll_sketch_estimate(hll_union_agg("sketch")),
    )


def approx_posting_delays(tables: TableMap) -> DataFrame:
    """Estimate quantiles of the delay from the start of the booking day to posting, per ledger and warehouse."""
    delay = seconds_between(col("move_date").cast("timestamp_ntz"), "posted_at")
    delay_stats = aggregate(
        filter_valid_dates(movements(tables)).withColumn("delay", delay),
        ["ledger", "warehouse"],
        row_count=count("*"),
        max_seconds=F.max("delay"),
        quantiles=percentile_approx(
            "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
        ),
    )
    quantiles = {
        name: col("quantiles")[index] for index, name in enumerate(DELAY_QUANTILES)
    }
    return delay_stats.withColumns(quantiles).drop("quantiles")


def approx_busiest_parts(tables: TableMap, min_share: float = 0.003) -> DataFrame:
    """Return part numbers whose estimated share of a ledger's rows is at least ``min_share``."""
    partial_sketches = aggregate(
        movements(tables)
        .where("part_no <> ''")
        .withColumn("lot", spark_partition_id() % MERGE_GROUPS),
        ["ledger", "lot"],
        rows=count("*"),
        sketch=expr(f"approx_top_k_accumulate(part_no, {FREQUENT_COUNTERS})"),
    )
    counters = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {FREQUENT_COUNTERS})"
    )
    ledger_counts = aggregate(
        partial_sketches, ["ledger"], ledger_rows=F.sum("rows"), counters=counters
    )
    part_counts = ledger_counts.select(
        "*", inline("counters").alias("part_no", "estimated_rows")
    )
    frequent_parts = part_counts.where(
        col("estimated_rows") >= col("ledger_rows") * min_share
    )
    return frequent_parts.select("ledger", "part_no", "ledger_rows", "estimated_rows")
