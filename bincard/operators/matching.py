"""Allocation of supply to demand, allowing partial matches on both sides."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lead

from bincard.functions.quantities import to_amount, null_to_zero


def match_in_order(
    entries: DataFrame, keys: Sequence[str], is_demand: Column, turn: Column
) -> DataFrame:
    """Allocate supply to demand within each key, first in, first out (FIFO) by ``turn``.

    Entries must have a positive ``qty`` and should be pre-aggregated to a few per key: one per day or
    location, not per posting. Each output row has the ``turn`` values of the matched ``demand`` and
    ``supply`` and the allocated ``qty``; ``supply`` is null for unmet demand.

    Cumulative quantities are computed separately for demand and supply. Each interval between
    consecutive totals maps to one demand and one supply, so sorting the totals avoids a join.
    """
    tagged = entries.select(
        *keys, "qty", is_demand.alias("wants"), turn.alias("turn")
    ).repartition(*keys)
    cumulative_qty = F.sum("qty").over(
        Window.partitionBy(*keys, "wants").orderBy("turn")
    )
    desc_window = Window.partitionBy(*keys).orderBy(desc("end"))
    allocations = tagged.withColumn("end", to_amount(cumulative_qty)).select(
        *keys,
        expr("min(if(wants, turn, NULL))").over(desc_window).alias("demand"),
        expr("min(if(wants, NULL, turn))").over(desc_window).alias("supply"),
        to_amount(col("end") - null_to_zero(lead("end").over(desc_window))).alias(
            "qty"
        ),
    )
    return allocations.where("demand IS NOT NULL AND qty > 0")
