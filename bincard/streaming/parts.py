"""Streaming queries for the part ledgers."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from bincard.codes import PART_KEY, STOCK_LEDGERS
from bincard.functions.dates import as_date, epoch_hours, format_iso_date
from bincard.functions.quantities import roll_forward, total
from bincard.jobs.current import store_inventories
from bincard.operators.aggregates import aggregate, union_all
from bincard.operators.cleaning import add_constant_columns
from bincard.operators.joins import skew_join
from bincard.periods import Period, ym, ymd
from bincard.plans import part_ledger as ledger
from bincard.plans.history.alerts import recompute_alerts
from bincard.plans.parts.balances import ledger_totals
from bincard.plans.parts.current import inventories
from bincard.scratch import discarding_scratch, materialize
from bincard.sinks.buckets import BucketedCopy
from bincard.sinks.layout import TableSpec
from bincard.sinks.store import Store, append_rows
from bincard.sources.schemas import SCHEMAS
from bincard.sources.tables import Tables
from bincard.streaming.batches import (
    computed_once,
    has_stream_started,
    is_new_batch,
    start,
)

WAREHOUSE_TOTALS = TableSpec(
    "daily_warehouse_totals",
    """move_date date, warehouse string, ledger string, row_count bigint, qty decimal(28,4), late_rows bigint,
    last_posted_at timestamp_ntz""",
    keys=("move_date", "warehouse", "ledger"),
)
DISTINCT_POSTINGS = TableSpec(
    "distinct_postings",
    f"{SCHEMAS['part_movements']}, posted_date date",
    keys=("posted_date",),
)
SHORTAGE_ALERTS = TableSpec(
    "shortage_alerts",
    """part_no string, cm string, posted_at timestamp_ntz, balance_before decimal(28,4),
    balance_after decimal(28,4), recovered_at timestamp_ntz""",
    keys=(*PART_KEY, "posted_at"),
)
# The hour is stored as an integer because Parquet data skipping works on integers but not on timestamp_ntz.
SHORTAGE_STEPS = TableSpec(
    "shortage_steps",
    "part_no string, cm string, posted_at timestamp_ntz, hour int, change decimal(28,4), batch bigint",
    keys=("batch",),
)
SHORTAGE_TOTALS = TableSpec(
    "shortage_totals",
    "part_no string, cm string, change decimal(28,4), steps bigint",
    keys=PART_KEY,
)


def monthly_table_spec(spec: TableSpec, run_date: date) -> TableSpec:
    """Return ``spec`` with the run month appended to its name, e.g. ``shortage_alerts_202403``."""
    return replace(spec, name=f"{spec.name}_{ym(run_date)}")


def stream_current_stock(
    tables: Tables,
    store: Store,
    run_date: date,
    run_ts: datetime | None = None,
    include_zero: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``part_stock_current`` so that it matches a full refresh for ``run_date`` after every batch.

    The state is two sums per part. The first batch writes all parts, including those without movements;
    later batches write only the parts with new movements. Writes contain balances rather than deltas, so
    replaying a batch is idempotent. Updates are stamped with ``run_ts``, which defaults to the batch's
    processing time. If there are no movements on first startup, the opening balances are written immediately.
    """
    tables.verify("part_openings")
    totals = ledger_totals(
        tables.streams("part_movements"), run_date, ["received_qty", "issued_qty"]
    )
    query_name = f"current_stock_{ymd(run_date)}"
    openings = ledger.distinct_openings(tables, run_date)
    if not has_stream_started(store, query_name) and tables["part_movements"].isEmpty():
        initial_balances = openings.withColumn("balance", col("opening_qty"))
        store_inventories(
            inventories(initial_balances, include_zero), store, run_ts or datetime.now()
        )
    bucketed_openings = BucketedCopy(openings, "part_no")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df) as updates:
            parts = skew_join(
                bucketed_openings.near(updates) if batch_id else openings,
                updates,
                PART_KEY,
                "inner" if batch_id else "left",
            )
            balances = parts.withColumn(
                "balance", roll_forward("opening_qty", "received_qty", "issued_qty")
            )
            store_inventories(
                inventories(balances, include_zero), store, run_ts or datetime.now()
            )

    return start(totals, process_batch, store, query_name, every)


def stream_daily_warehouse_totals(
    tables: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert totals per booking date, warehouse and ledger, updating past dates when late rows arrive."""
    totals = aggregate(
        ledger.filter_valid_dates(
            ledger.movements(tables.streams("part_movements")).where(ledger.HAS_KEY)
        ),
        WAREHOUSE_TOTALS.keys,
        row_count=count("*"),
        qty=total("qty"),
        late_rows=count_if(as_date("posted_at") > col("move_date")),
        last_posted_at=F.max("posted_at"),
    )
    table = store.keyed(WAREHOUSE_TOTALS)
    return start(
        totals,
        lambda batch_df, _: table.put(batch_df),
        store,
        WAREHOUSE_TOTALS.name,
        every,
    )


def stream_distinct_postings(
    tables: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each posting to ``distinct_postings`` exactly once, no matter how late its duplicates arrive.

    Deduplicating in streaming state would keep a second copy of the whole ledger. Duplicates share a
    posting timestamp, so each batch is instead compared only with the stored rows for its own dates
    and timestamps. This also makes replaying a batch idempotent.
    """
    table = store.partitioned(DISTINCT_POSTINGS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        (batch_dates,) = batch_df.agg(
            collect_set("posted_date").cast("array<string>")
        ).first()
        partition_rows = table.read().where(
            format_iso_date("posted_date").isin(batch_dates)
        )
        existing_rows = skew_join(
            partition_rows,
            batch_df.select("posted_at").distinct(),
            ["posted_at"],
            "left_semi",
        )
        combined_rows = union_all(
            batch_df, add_constant_columns(existing_rows, {"is_stored": True})
        )
        new_rows = aggregate(
            combined_rows, batch_df.columns, stored=count("is_stored")
        ).where("stored = 0")
        append_rows(new_rows.hint("rebalance", "posted_date"), table)

    postings = ledger.movements(tables.streams("part_movements"))
    dated_postings = postings.withColumn("posted_date", as_date("posted_at"))
    return start(dated_postings, process_batch, store, DISTINCT_POSTINGS.name, every)


def stream_shortage_alerts(
    tables: Tables, store: Store, run_date: date, every: str | None = None
) -> StreamingQuery:
    """Maintain the run month's alert table, with one row for each time a part's balance went negative.

    A late posting changes every subsequent balance of its part, so alerts can be added, moved or removed.
    The month's balance deltas (steps) are therefore stored in one table, where a hot key's rows can be
    spread across many tasks, and their per-part totals in another. Each batch reads steps only as far
    back as its earliest posting, and recomputes alerts only for the affected parts and time ranges.
    """
    tables.verify("part_openings")
    month = Period.month_of(run_date)
    openings = BucketedCopy(ledger.opening_entries(tables, month), "part_no")
    steps_table = store.partitioned(monthly_table_spec(SHORTAGE_STEPS, run_date))
    totals_table = store.keyed(monthly_table_spec(SHORTAGE_TOTALS, run_date))
    alerts_table = store.keyed(monthly_table_spec(SHORTAGE_ALERTS, run_date))

    @discarding_scratch()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        group_cols = [*PART_KEY, "posted_at", epoch_hours("posted_at").alias("hour")]
        deltas = aggregate(batch_df, group_cols, change=total(ledger.STOCK_CHANGE))
        if not steps_table.replace(add_constant_columns(deltas, {"batch": batch_id})):
            return
        all_steps = steps_table.read()
        batch_steps = all_steps.where(col("batch") == batch_id)
        agg_exprs = {"change": total("change"), "steps": count("*")}
        per_part = aggregate(
            batch_steps, PART_KEY, since=F.min("posted_at"), **agg_exprs
        )
        observation = Observation()
        updates = materialize(
            per_part.observe(observation, F.min(epoch_hours("since")).alias("hour"))
        )
        if is_new_batch(batch_id, totals_table):
            totals_table.accumulate(updates, agg_exprs, {"batch": batch_id})

        balances = materialize(
            _latest_balances(
                updates, openings.near(updates), totals_table.read(matching=updates)
            )
        )
        recent_steps = all_steps.where(col("hour") >= observation.get["hour"])
        alerts_table.exchange(
            *recompute_alerts(
                alerts_table.read(matching=balances), recent_steps, balances
            )
        )

    postings = ledger.dated_movements(
        tables.streams("part_movements"), month, STOCK_LEDGERS
    )
    return start(postings, process_batch, store, alerts_table.layout.name, every)


def _latest_balances(
    updated_parts: DataFrame, openings: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return the updated parts that have an opening, with ``latest_balance``: the max opening plus all deltas."""
    matched_openings = skew_join(openings, updated_parts, PART_KEY, "inner")
    max_openings = aggregate(
        matched_openings, [*PART_KEY, "since"], opening_qty=F.max("opening_qty")
    )
    return max_openings.join(totals, list(PART_KEY)).withColumn(
        "latest_balance", expr("opening_qty + change")
    )
