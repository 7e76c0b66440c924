"""Part ledger jobs: raw extract ingestion, incremental totals, and the month-end close."""

import logging
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    lit,
    substring,
    trim,
    when,
    xxhash64,
)

from bincard.codes import PART_KEY
from bincard.functions.dates import is_valid_date, timestamp_ntz_literal
from bincard.functions.quantities import total
from bincard.jobs.layouts import (
    CLOSED_OPENINGS,
    LEDGER_TOTALS,
    PART_LEDGER,
    PART_LEDGER_QUARANTINE,
)
from bincard.jobs.outcome import Outcome, count_reasons
from bincard.operators.aggregates import aggregate, union_all
from bincard.operators.cleaning import (
    normalize_keys,
    split_rejects,
    add_constant_columns,
)
from bincard.periods import Period, ym
from bincard.plans import part_ledger
from bincard.plans.parts.balances import TOTALS
from bincard.plans.parts.closing import next_openings
from bincard.scratch import discarding_scratch, materialize_with_counts
from bincard.sinks.store import Store, replace_day
from bincard.sources.tables import SourceError, Tables

log = logging.getLogger(__name__)

LEDGER_MEASURES = ("received_qty", "issued_qty", "extra_qty")


def land_part_ledgers(
    tables: Tables, store: Store, extract_id: str | None = None
) -> Outcome:
    """Trim and load an extract's valid movements into ``part_ledger``, and quarantine the rest unchanged.

    The ledger can then serve as the ``part_movements`` source, with partition pruning by day.
    Each extract is written to its own partitions, so reloading is idempotent and a corrected extract
    with the same ``extract_id`` overwrites the original. The id defaults to an order-independent
    checksum of the extract's rows.
    """
    tables.verify("part_movements")
    extract_df = tables["part_movements"]
    rules = {
        "no_part": expr("(trim(part_no) <> '') IS NOT TRUE"),
        "no_cm": isnull("cm"),
        "bad_date": isnull("move_ymd") | ~is_valid_date(trim("move_ymd")),
        "no_qty": isnull("qty"),
    }
    extract_id = extract_id or _checksum(extract_df)
    valid_df, rejected_df = split_rejects(
        add_constant_columns(extract_df, {"extract_id": extract_id}), rules
    )

    ledger = store.partitioned(PART_LEDGER)
    quarantine = store.partitioned(PART_LEDGER_QUARANTINE)
    is_current_extract = col("extract_id") == extract_id
    (existing_days,) = (
        ledger.read().where(is_current_extract).agg(collect_set("move_ymd")).first()
    )
    quarantine.replace(rejected_df, clearing=[extract_id])
    # Rebalance by day to avoid small files and to split skewed days across tasks.
    rebalanced_df = normalize_keys(valid_df).hint("rebalance", "move_ymd")
    rows_written = ledger.replace(
        rebalanced_df, clearing=existing_days, extract_id=extract_id
    )
    reject_counts = count_reasons(
        quarantine.read().where(is_current_extract), "extract_id"
    )
    return Outcome(PART_LEDGER.name, rows_written, reject_counts).logged()


def _checksum(df: DataFrame) -> str:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    (checksum,) = df.agg(F.sum(row_hash.cast("decimal(28,0)"))).first()
    return f"x{int(checksum or 0) % 2**64:016x}"


class _Mark(NamedTuple):
    """Load watermark covering postings up to ``through`` and future-dated ones at or after ``ahead``."""

    through: datetime | None
    ahead: datetime | None

    @classmethod
    def stored_in(cls, progress: dict) -> "_Mark":
        timestamps = progress.get("posted_through"), progress.get("posted_ahead")
        return cls(*(ts and datetime.fromisoformat(ts) for ts in timestamps))

    def as_progress(self) -> dict:
        through, ahead = (ts and ts.isoformat() for ts in self)
        return {"posted_through": through, "posted_ahead": ahead}

    def covers(self) -> Column:
        is_past = (
            col("posted_at") <= timestamp_ntz_literal(self.through)
            if self.through
            else lit(False)
        )
        return (
            is_past | (col("posted_at") >= timestamp_ntz_literal(self.ahead))
            if self.ahead
            else is_past
        )


@discarding_scratch()
def advance_ledger_totals(
    tables: Tables,
    store: Store,
    posted_before: datetime | None = None,
    run_ts: datetime | None = None,
) -> Outcome:
    """Merge the movements posted since the last load, and before ``posted_before``, into ``ledger_totals``.

    Without a cutoff, all source rows are included. A backdated movement updates the month it is
    booked in. The watermark is committed atomically with the totals, so a repeated load is a no-op.

    Future-dated postings do not advance the watermark past ``run_ts``. Every load recounts the rows
    covered by the previous watermark and recomputes the totals if it finds late-arriving rows.
    """
    tables.verify("part_movements")
    table = store.keyed(LEDGER_TOTALS)
    movements_df = tables["part_movements"]
    prev_watermark = _Mark.stored_in(table.progress)
    expected_count = table.progress.get("postings", 0)
    watermark = _advance_watermark(
        prev_watermark, movements_df, posted_before, run_ts or datetime.now()
    )
    actual_count, total_count = movements_df.agg(
        count_if(prev_watermark.covers()), count_if(watermark.covers())
    ).first()
    if actual_count < expected_count:
        raise SourceError(
            f"part_movements: {expected_count - actual_count} postings that are in the totals have gone"
        )
    if (watermark, total_count) == (prev_watermark, expected_count):
        log.info("%s: there are no new postings to take", LEDGER_TOTALS.name)
        return Outcome(LEDGER_TOTALS.name)

    load_id = table.progress.get("load", 0) + 1
    progress = {"load": load_id, "postings": total_count, **watermark.as_progress()}
    if actual_count == expected_count:
        deltas_df = _monthly_totals(
            movements_df.where(watermark.covers() & ~prev_watermark.covers())
        )
    else:
        log.warning(
            "%s: %d postings have turned up behind the mark",
            LEDGER_TOTALS.name,
            actual_count - expected_count,
        )
        deltas_df = _compute_deltas(
            _monthly_totals(movements_df.where(watermark.covers())), table.read()
        )
    deltas_df, rows_written = materialize_with_counts(deltas_df, lit(True))
    table.accumulate(
        add_constant_columns(deltas_df, {"last_load": load_id}),
        [*LEDGER_MEASURES, "row_count"],
        progress,
    )
    return Outcome(LEDGER_TOTALS.name, rows_written).logged()


def _advance_watermark(
    watermark: _Mark, df: DataFrame, posted_before: datetime | None, run_ts: datetime
) -> _Mark:
    if posted_before:
        return watermark._replace(
            through=max(
                posted_before - timedelta.resolution, watermark.through or datetime.min
            )
        )
    posted_at = col("posted_at")
    is_past = posted_at <= timestamp_ntz_literal(
        max(run_ts, watermark.through or datetime.min)
    )
    max_past_ts, min_future_ts = df.agg(
        F.max(when(is_past, posted_at)), F.min(when(~is_past, posted_at))
    ).first()
    return _Mark(
        max(filter(None, (max_past_ts, watermark.through)), default=None), min_future_ts
    )


def _compute_deltas(totals_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return ``totals_df`` minus ``stored_df`` per key, omitting unchanged keys."""
    negated_df = stored_df.withColumns(
        {name: -col(name) for name in (*LEDGER_MEASURES, "row_count")}
    )
    sums = {name: total(name) for name in LEDGER_MEASURES}
    deltas_df = aggregate(
        union_all(totals_df, negated_df),
        LEDGER_TOTALS.keys,
        **sums,
        row_count=F.sum("row_count"),
    )
    return deltas_df.where(
        " OR ".join(f"{name} <> 0" for name in (*LEDGER_MEASURES, "row_count"))
    )


def _monthly_totals(movements_df: DataFrame) -> DataFrame:
    return aggregate(
        part_ledger.dated_movements({"part_movements": movements_df}),
        [*PART_KEY, substring("move_ymd", 1, 6).alias("ym")],
        **{name: total(*TOTALS[name]) for name in LEDGER_MEASURES},
        row_count=count("*"),
    )


def close_month(tables: Tables, store: Store, day_in_month: date) -> Outcome:
    """Write the next month's opening balances to ``closed_openings``. A rerun overwrites only that month."""
    tables.verify("part_openings", "part_movements")
    next_month = ym(Period.month_of(day_in_month).stop)
    rows_written = replace_day(
        next_openings(tables, day_in_month),
        store.partitioned(CLOSED_OPENINGS),
        next_month,
    )
    return Outcome(CLOSED_OPENINGS.name, rows_written).logged()
