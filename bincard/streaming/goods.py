"""Streaming queries for finished goods and their deliveries."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, nvl2
from pyspark.sql.streaming import StreamingQuery

from bincard.codes import DELIVERY_KEY
from bincard.functions.dates import as_date
from bincard.functions.quantities import total
from bincard.operators.aggregates import aggregate, distinct_rows, union_all
from bincard.operators.joins import skew_join, sum_per_model
from bincard.periods import Period, ymd
from bincard.plans import goods_ledger as ledger
from bincard.plans.goods.sessions import (
    SESSION_GAP,
    merge_sessions,
    build_partial_sessions,
)
from bincard.scratch import discarding_scratch, materialize
from bincard.sinks.buckets import BucketedCopy
from bincard.sinks.layout import TableSpec
from bincard.sinks.store import Store
from bincard.sources.tables import Tables
from bincard.streaming.batches import (
    computed_once,
    deduplicate_keys,
    is_new_batch,
    start,
)

GOODS_INVENTORY = TableSpec(
    "goods_inventory", "model string, inventory decimal(28,4)", keys=("model",)
)
OVERDUE_DELIVERIES = TableSpec(
    "overdue_deliveries",
    """invoice_no string, order_no string, due_date date, state string, first_loaded_at timestamp_ntz,
    days_late int""",
    keys=DELIVERY_KEY,
)
LOADING_SESSIONS = TableSpec(
    "loading_sessions",
    "invoice_no string, order_no string, started_at timestamp_ntz, ended_at timestamp_ntz, load_count bigint",
    keys=(*DELIVERY_KEY, "started_at"),
)


def stream_goods_inventory(
    tables: Tables,
    store: Store,
    run_date: date,
    company: str,
    sites: Collection[str],
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each active model's inventory as of ``run_date`` from pallet movements and loads.

    A delivery's picked quantities are deducted on its first load. The month's loads are deduplicated
    by delivery key in streaming state, so later loads deduct nothing. Null quantities count as 0.
    The first batch overwrites the table with the opening balances plus its deltas; later batches
    apply their deltas incrementally.

    Picks are bucketed at stream startup, and each batch reads only the buckets for its deliveries.
    A stream-static join would reshuffle all picking records on every batch.
    """
    tables.verify("models", "stock_balance", "delivery_lines")
    month = Period.month_to_date(run_date)
    source_streams = tables.streams("assortments", "delivery_loads")
    table = store.keyed(GOODS_INVENTORY)
    picks = BucketedCopy(ledger.picks(tables), "invoice_no")

    @discarding_scratch()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = {"day": ymd(run_date), "batch": batch_id}
        if batch_id and table.progress.get("day") != progress["day"]:
            raise RuntimeError(
                f"{GOODS_INVENTORY.name} no longer holds the stock as of {run_date}"
            )
        with computed_once(batch_df) as events:
            deltas = _stock_changes(picks, events)
            if batch_id == 0:
                book_balances = ledger.book_rows(tables, month, company, sites)
                entries = union_all(
                    book_balances.selectExpr("model", "opening_qty AS inventory"),
                    deltas,
                )
                inventory = sum_per_model(
                    ledger.products(tables).select("model"), entries, "inventory"
                )
                table.exchange(table.read(), inventory, progress)
            elif is_new_batch(batch_id, table):
                model_deltas = materialize(
                    aggregate(deltas, ["model"], inventory=total("inventory"))
                )
                active_deltas = model_deltas.join(
                    table.read(matching=model_deltas), "model", "left_semi"
                )
                table.accumulate(active_deltas, ["inventory"], progress)

    pallet_movements = ledger.pallet_moves(source_streams, month, company)
    stream = union_all(
        pallet_movements.selectExpr("model", f"{ledger.PALLET_CHANGE} AS inventory"),
        deduplicate_keys(ledger.loads(source_streams, month), DELIVERY_KEY),
    )
    return start(
        stream, process_batch, store, f"{GOODS_INVENTORY.name}_{ymd(run_date)}", every
    )


def _stock_changes(picks: BucketedCopy, events: DataFrame) -> DataFrame:
    """Return the ``inventory`` delta for each pallet movement and each pick of a newly loaded delivery."""
    loaded_keys = events.where(ledger.IS_DELIVERY).select(*DELIVERY_KEY)
    shipped_picks = skew_join(
        picks.near(loaded_keys), loaded_keys, DELIVERY_KEY, "left_semi"
    )
    pallet_deltas = events.where("model IS NOT NULL").select("model", "inventory")
    return union_all(
        shipped_picks.selectExpr("model", "-picked_qty AS inventory"), pallet_deltas
    )


def stream_overdue_deliveries(
    tables: Tables, store: Store, due_by: date, company: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the table of deliveries due by ``due_by`` that were not loaded by their due date.

    Headers and loads are unioned into one aggregation, whose state is two timestamps per delivery.
    They may arrive in either order, and a delivery is removed once an on-time load is received.
    """
    source_streams = tables.streams("delivery_headers", "delivery_loads")
    table = store.keyed(OVERDUE_DELIVERIES)
    deliveries = aggregate(
        union_all(
            ledger.due_times(source_streams, company), ledger.loads(source_streams)
        ),
        DELIVERY_KEY,
        due_date=as_date(F.min("due_at")),
        first_loaded_at=F.min("loaded_at"),
    )
    # A due date can only move earlier, so a delivery that is not yet due has no stored row to remove.
    due_deliveries = deliveries.where(col("due_date") <= due_by).withColumns(
        {
            "state": nvl2("first_loaded_at", lit("loaded_late"), lit("not_loaded")),
            "days_late": datediff(as_date("first_loaded_at"), "due_date"),
        }
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.put(batch_df, remove_if="days_late <= 0")

    return start(
        due_deliveries,
        process_batch,
        store,
        f"{OVERDUE_DELIVERIES.name}_{ymd(due_by)}",
        every,
    )


def stream_loading_sessions(
    tables: Tables, store: Store, gap: timedelta = SESSION_GAP, every: str | None = None
) -> StreamingQuery:
    """Incrementally sessionize each delivery's loads. A late-arriving load can merge two stored sessions.

    The session table serves as the state. Load counts are additive, so the table also records the
    last processed batch ID, and replayed batches are skipped.
    """
    table = store.keyed(LOADING_SESSIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(batch_id, table):
            existing_sessions = table.read(
                matching=distinct_rows(batch_df, DELIVERY_KEY)
            )
            partial_sessions = union_all(
                existing_sessions, build_partial_sessions(batch_df, gap)
            )
            table.exchange(
                existing_sessions,
                merge_sessions(partial_sessions, gap),
                progress={"batch": batch_id},
            )

    return start(
        ledger.loads(tables.streams("delivery_loads")),
        process_batch,
        store,
        LOADING_SESSIONS.name,
        every,
    )
