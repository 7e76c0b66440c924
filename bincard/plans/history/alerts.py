"""Alerts for postings that take a part's stock below zero."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_first, expr

from bincard.codes import PART_KEY
from bincard.functions.dates import epoch_hours
from bincard.functions.quantities import to_amount, total
from bincard.operators.aggregates import aggregate, union_all
from bincard.operators.joins import skew_join, salted_join
from bincard.operators.running import AggregateSpec, add_running_aggregates
from bincard.operators.skew import find_hot_keys
from bincard.scratch import materialize


def recompute_alerts(
    alerts: DataFrame, deltas: DataFrame, changed_parts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored ``alerts`` invalidated by new deltas, and their replacements.

    An alert records the posting time at which a balance went negative and the next one at which it
    recovered. ``deltas`` has a ``change`` per part and ``posted_at``. ``changed_parts`` lists the
    parts with new deltas, each with its earliest new posting time (``since``), its total number of
    deltas (``steps``) and the resulting ``latest_balance``.

    Balances are computed backwards from the latest, so deltas before ``since`` are not needed. An
    earlier alert can only get a new recovery time if it is still open at ``since``.
    """
    start_times = changed_parts.select(*PART_KEY, "since")
    stale = skew_join(alerts, start_times, PART_KEY, "inner").where(
        "(recovered_at < since) IS NOT TRUE"
    )
    hot_keys = materialize(find_hot_keys(changed_parts, PART_KEY, "steps"))
    affected_deltas = salted_join(
        deltas, start_times, PART_KEY, hot_keys, "inner"
    ).where("posted_at >= since")

    entries = union_all(
        changed_parts.select(*PART_KEY, "latest_balance"),
        aggregate(affected_deltas, [*PART_KEY, "posted_at"], change=total("change")),
    )
    levels = _reverse_running_aggregates(
        entries,
        hot_keys,
        latest_balance=(F.max, "latest_balance"),
        undone=(F.sum, "change"),
    )
    crossings = levels.select(
        *PART_KEY,
        "posted_at",
        to_amount(expr("latest_balance - undone")).alias("balance_before"),
        to_amount(expr("latest_balance - undone + change")).alias("balance_after"),
    ).where("(balance_before < 0) <> (balance_after < 0)")

    open_alerts = stale.where("posted_at < since").select(*crossings.columns)
    crossings = materialize(crossings.unionByName(open_alerts))
    recovery = expr("if(balance_after >= 0, posted_at, NULL)")
    return stale, _reverse_running_aggregates(
        crossings, hot_keys, recovered_at=(F.min, recovery)
    ).where("balance_after < 0")


def _reverse_running_aggregates(
    df: DataFrame, hot_keys: DataFrame, **aggregates: AggregateSpec
) -> DataFrame:
    """Add running aggregates per part in descending ``posted_at`` order, nulls first."""
    latest_first = [desc_nulls_first("posted_at")]
    return add_running_aggregates(
        df,
        PART_KEY,
        [-epoch_hours("posted_at")],
        latest_first,
        hot=hot_keys,
        **aggregates,
    )
