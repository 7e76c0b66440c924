"""Sessionization of each delivery's loading events by inactivity gap."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, when

from bincard.codes import DELIVERY_KEY
from bincard.functions.dates import timestamp_ntz_literal, seconds_between
from bincard.operators.aggregates import aggregate

SESSION_GAP = timedelta(minutes=60)


def build_partial_sessions(loads: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate loads into one partial session per delivery and time bucket of length ``gap``.

    Events in a bucket are at most ``gap`` apart, so a partial session never spans two sessions.
    """
    if gap < timedelta(seconds=1):
        raise ValueError("the gap between sessions must be at least a second")
    time_bucket = floor(
        seconds_between(timestamp_ntz_literal(date(1970, 1, 1)), "loaded_at")
        / int(gap.total_seconds())
    )
    partial_sessions = aggregate(
        loads,
        [*DELIVERY_KEY, time_bucket.alias("slot")],
        started_at=F.min("loaded_at"),
        ended_at=F.max("loaded_at"),
        load_count=count("*"),
    )
    return partial_sessions.drop("slot")


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most ``gap`` apart."""
    delivery_window = Window.partitionBy(*DELIVERY_KEY).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        delivery_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("started_at") - max_previous_end <= lit(gap)
    with_start_flags = partial_sessions.withColumn(
        "session", when(is_same_session, 0).otherwise(1)
    )
    sessions = aggregate(
        with_start_flags.withColumn("session", F.sum("session").over(delivery_window)),
        [*DELIVERY_KEY, "session"],
        started_at=F.min("started_at"),
        ended_at=F.max("ended_at"),
        load_count=F.sum("load_count"),
    )
    return sessions.drop("session")
