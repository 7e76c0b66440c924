"""Pallet dwell times between inbound and outbound movements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from bincard.codes import INBOUND, OUTBOUND
from bincard.functions.dates import epoch_hours, seconds_between
from bincard.operators.aggregates import aggregate
from bincard.operators.cleaning import normalize_keys
from bincard.operators.filters import filter_by_codes
from bincard.operators.running import add_running_aggregates
from bincard.operators.skew import find_hot_keys
from bincard.plans.goods_ledger import IS_INBOUND, IS_OUTBOUND
from bincard.scratch import materialize
from bincard.sources.tables import TableMap

PALLET_KEY = ("pallet_no", "model")


def pallet_dwell_times(tables: TableMap, company: str) -> DataFrame:
    """Match each outbound pallet event to its most recent inbound time and compute the dwell in seconds.

    The as-of match uses a running maximum instead of a join: placeholder pallet numbers such as ``0``
    are so frequent that joining their inbound and outbound events would cause a row explosion.
    """
    filtered = filter_by_codes(
        tables["assortments"], {"company": [company], "direction": [INBOUND, OUTBOUND]}
    )
    movements = normalize_keys(filtered).where(
        "moved_at IS NOT NULL AND model IS NOT NULL AND pallet_no <> ''"
    )
    events = aggregate(
        movements,
        [*PALLET_KEY, "moved_at"],
        came_at=expr(f"max(moved_at) FILTER (WHERE {IS_INBOUND})"),
        left=expr(f"bool_or({IS_OUTBOUND})"),
    )
    events = materialize(events)
    matched = add_running_aggregates(
        events,
        PALLET_KEY,
        blocks=[epoch_hours("moved_at")],
        order=["moved_at"],
        hot=find_hot_keys(events, PALLET_KEY),
        in_at=(F.max, "came_at"),
    )
    return matched.where(col("left")).select(
        *PALLET_KEY,
        col("moved_at").alias("out_at"),
        "in_at",
        seconds_between("in_at", "moved_at").alias("dwell_seconds"),
    )
