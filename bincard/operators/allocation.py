"""First-come, first-served stock allocation without partial fulfillment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from bincard.functions.quantities import to_amount, null_to_zero
from bincard.operators.aggregates import aggregate, union_all
from bincard.operators.joins import skew_join
from bincard.operators.running import add_running_aggregates
from bincard.scratch import materialize, materialize_with_counts

# Number of demands per key that a task processes sequentially in one pass. Spark applies a window
# group limit before the shuffle only up to the threshold below, so that also caps the batch size.
SEQUENTIAL_BATCH_SIZE = 1000
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def reserve_in_order(
    demands: DataFrame,
    key: str,
    order_by: Sequence[str],
    batch_size: int = SEQUENTIAL_BATCH_SIZE,
) -> DataFrame:
    """Allocate stock to each key's demands in ``order_by`` order, skipping any that exceed the remaining stock.

    ``demands`` must have a positive ``demand_qty``, repeat the key's ``stock_qty`` on every row, and
    be unique on ``key`` and ``order_by``. The result adds ``reserved`` and ``left_qty``.

    The rule is sequential, but most of the work runs in parallel. A running sum allocates every
    demand before the first shortfall, and later demands that exceed the remaining stock are
    permanently rejected. Only the few that still fit are processed sequentially, in bounded
    batches, until none remain.
    """
    sequenced = _assign_sequence(demands, key, order_by)
    allocations, has_more = [], True
    pending = sequenced.select(key, "_block", "_turn", "demand_qty", "stock_qty")
    while has_more:
        allocated, candidates = _allocate_until_shortfall(pending, key)
        batch, has_more = materialize_with_counts(
            _allocate_next_batch(candidates, key, batch_size), col("_more")
        )
        allocations += [
            allocated.select("_turn"),
            batch.select(explode("_served").alias("_turn")),
        ]
        resume_state = batch.where("_more").select(key, "stock_qty", "_last")
        pending = skew_join(candidates.drop("stock_qty"), resume_state, [key], "inner")
        pending = pending.where("_turn > _last").drop("_last")

    flagged = sequenced.join(
        union_all(*allocations).withColumn("reserved", lit(True)), "_turn", "left"
    )
    reserved_qty = when(col("reserved"), col("demand_qty"))
    return add_running_aggregates(
        flagged, [key], ["_block"], ["_turn"], _taken=(F.sum, reserved_qty)
    ).select(
        *demands.columns,
        isnotnull("reserved").alias("reserved"),
        to_amount(col("stock_qty") - null_to_zero("_taken")).alias("left_qty"),
    )


def _assign_sequence(
    demands: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``_turn``, a unique ID that increases in allocation order, and ``_block``, its range partition ID.

    Range partitioning splits a hot key evenly regardless of its values; materializing fixes the boundaries.
    """
    partitioned = demands.repartitionByRange(key, *order_by).sortWithinPartitions(
        key, *order_by
    )
    id_columns = {
        "_block": spark_partition_id(),
        "_turn": monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(id_columns))


def _allocate_until_shortfall(
    pending: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the demands allocated before the first shortfall, and later ones that fit the remaining stock."""
    eligible = pending.where("demand_qty <= stock_qty")
    running = materialize(
        add_running_aggregates(
            eligible, [key], ["_block"], ["_turn"], _asked=(F.sum, "demand_qty")
        )
    )
    allocated = running.where("_asked <= stock_qty")
    remaining_stock = aggregate(
        allocated, [key], stock_qty=to_amount(F.min(expr("stock_qty - _asked")))
    )
    unallocated = running.where("_asked > stock_qty").drop("_asked", "stock_qty")
    return allocated, skew_join(unallocated, remaining_stock, [key], "inner").where(
        "demand_qty <= stock_qty"
    )


def _allocate_next_batch(pending: DataFrame, key: str, limit: int) -> DataFrame:
    """Process the next ``limit`` demands per key; return allocations, remaining stock and whether more may fit."""
    limit = min(
        limit,
        max(int(pending.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)), 0) or limit,
    )
    row_number = F.row_number().over(Window.partitionBy(key).orderBy("_turn"))
    # Spark applies this limit within each input partition before the shuffle.
    batch = pending.withColumn("_place", row_number).where(col("_place") <= limit)
    demands_by_key = aggregate(
        batch,
        [key, "stock_qty"],
        _lines=sort_array(collect_list(struct("_turn", "demand_qty"))),
    )

    def allocate_demand(state: Column, demand: Column) -> Column:
        next_state = struct(
            to_amount(state["stock_qty"] - demand["demand_qty"]).alias("stock_qty"),
            array_append(state["_served"], demand["_turn"]).alias("_served"),
        )
        return when(demand["demand_qty"] <= state["stock_qty"], next_state).otherwise(
            state
        )

    initial = struct(
        to_amount("stock_qty").alias("stock_qty"),
        array().cast("array<bigint>").alias("_served"),
    )
    return demands_by_key.withColumn(
        "_end", F.aggregate("_lines", initial, allocate_demand)
    ).selectExpr(
        key,
        "_end.*",
        "element_at(_lines, -1)._turn AS _last",
        f"size(_lines) = {limit} AND _end.stock_qty > 0 AS _more",
    )
