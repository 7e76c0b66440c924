"""Compare streams with brute-force references under out-of-order input, a restart and a replayed batch."""

import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from bincard.operators import joins, skew
from bincard.plans.goods.stock import with_inventory
from bincard.plans.goods_ledger import products
from bincard.sinks import buckets
from bincard.sources.tables import FileSource, Tables
from bincard.streaming import goods, parts
from tests.support import (
    COMPANY,
    DAY,
    SITES,
    Stopped,
    build_arrow_table,
    assert_results_equal,
    parse_booking_date,
    create_dataframe,
    load,
    make_movement_row,
    make_opening_balance_row,
    make_pallet_movement_row,
    product,
    recorded_plans,
    collect_sorted_rows,
    sort_rows,
    read_trimmed_rows,
    write_tables,
)


class FileStreamSources:
    """Source tables where the named tables stream from directories, one file per micro-batch."""

    def __init__(self, spark, data_dir: str, root, *table_names: str):
        self._root = root
        for name in table_names:
            (root / name).mkdir()
        sources = {
            name: FileSource(str(root / name), options={"maxFilesPerTrigger": "1"})
            for name in table_names
        }
        self.tables = Tables.in_folder(spark, data_dir, **sources)

    def deliver(self, name: str, rows) -> None:
        table = build_arrow_table(name, rows) if isinstance(rows, list) else rows
        pq.write_table(
            table,
            self._root / name / f"{len(list((self._root / name).iterdir()))}.parquet",
        )


@pytest.fixture
def replay(spark, awkward_folder, tmp_path, store, monkeypatch):
    """Stream edge-case data in three batches, failing after the second write so it is replayed on restart."""

    def run_with_restart(start_stream, table_names: list[str], *args) -> None:
        sources = FileStreamSources(spark, awkward_folder, tmp_path, *table_names)
        for name in table_names:
            arrow_table = pq.read_table(f"{awkward_folder}/{name}.parquet")
            for batch_id in range(3):
                sources.deliver(
                    name,
                    arrow_table.take(list(range(batch_id, arrow_table.num_rows, 3))),
                )

        def failing_foreach_batch(
            writer, write_batch, original_foreach_batch=DataStreamWriter.foreachBatch
        ):
            def write_then_fail(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                if batch_id == 1:
                    raise Stopped

            return original_foreach_batch(writer, write_then_fail)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            start_stream(sources.tables, store, *args).awaitTermination()
        start_stream(sources.tables, store, *args).awaitTermination()

    return run_with_restart


def group_times_by_delivery(
    data_dir: str, table: str, column: str, **filters
) -> dict[tuple, list]:
    timestamps = defaultdict(list)
    for row in read_trimmed_rows(data_dir, table):
        if (
            None not in (row["invoice_no"], row["order_no"], row[column])
            and filters.items() <= row.items()
        ):
            timestamps[row["invoice_no"], row["order_no"]].append(row[column])
    return {delivery_key: sorted(values) for delivery_key, values in timestamps.items()}


def read_movements_with_valid_keys(data_dir: str) -> list[dict]:
    rows = [
        row | {"day": parse_booking_date(row["move_ymd"])}
        for row in read_trimmed_rows(data_dir, "part_movements")
    ]
    return [
        row for row in rows if row["part_no"] and row["cm"] is not None and row["day"]
    ]


def test_goods_inventory_subtracts_each_delivery_once(
    spark, awkward_folder, store, replay
):
    replay(
        goods.stream_goods_inventory,
        ["assortments", "delivery_loads"],
        DAY,
        COMPANY,
        SITES,
    )
    tables = Tables.in_folder(spark, awkward_folder)
    expected_df = with_inventory(
        products(tables).select("model"), tables, DAY, COMPANY, SITES
    )
    assert_results_equal(store.keyed(goods.GOODS_INVENTORY).read(), expected_df)


def test_goods_inventory_does_not_mix_run_dates(spark, tmp_path, store):
    data_dir = write_tables(tmp_path, models=[product("M1")])
    sources = FileStreamSources(
        spark, data_dir, tmp_path, "assortments", "delivery_loads"
    )

    def stream_inventory_as_of(run_date: date) -> list[tuple]:
        goods.stream_goods_inventory(
            sources.tables, store, run_date, COMPANY, SITES
        ).awaitTermination()
        return collect_sorted_rows(store.keyed(goods.GOODS_INVENTORY).read())

    sources.deliver(
        "assortments",
        [
            make_pallet_movement_row("IN", "2024-03-19", 5),
            make_pallet_movement_row("OUT", "2024-03-20", 1),
        ],
    )
    assert stream_inventory_as_of(date(2024, 3, 19)) == [("M1", 5)]
    assert stream_inventory_as_of(date(2024, 3, 20)) == [("M1", 4)]
    sources.deliver("assortments", [make_pallet_movement_row("IN", "2024-03-01", 2)])
    with pytest.raises(StreamingQueryException, match="no longer holds"):
        stream_inventory_as_of(date(2024, 3, 19))
    assert stream_inventory_as_of(date(2024, 3, 20)) == [("M1", 6)]


def test_warehouse_totals_update_past_days_with_late_data(
    awkward_folder, store, replay
):
    replay(parts.stream_daily_warehouse_totals, ["part_movements"])
    groups = defaultdict(list)
    for row in read_movements_with_valid_keys(awkward_folder):
        groups[row["day"], row["warehouse"], row["ledger"]].append(row)
    assert collect_sorted_rows(store.keyed(parts.WAREHOUSE_TOTALS).read()) == sort_rows(
        (
            *group_key,
            len(rows),
            sum(row["qty"] or Decimal(0) for row in rows),
            sum(row["posted_at"].date() > row["day"] for row in rows),
            max(row["posted_at"] for row in rows),
        )
        for group_key, rows in groups.items()
    )


def test_postings_are_deduplicated(awkward_folder, store, replay):
    replay(parts.stream_distinct_postings, ["part_movements"])
    input_rows = [
        tuple(row.values())
        for row in read_trimmed_rows(awkward_folder, "part_movements")
    ]
    assert len(set(input_rows)) < len(input_rows)
    assert collect_sorted_rows(
        store.partitioned(parts.DISTINCT_POSTINGS).read().drop("posted_date")
    ) == sort_rows(set(input_rows))


def test_alerts_use_event_time_instead_of_arrival_order(
    awkward_folder, store, replay, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 10)
    replay(parts.stream_shortage_alerts, ["part_movements"], DAY)
    openings = defaultdict(list)
    net_changes = defaultdict(lambda: defaultdict(Decimal))
    for row in read_trimmed_rows(awkward_folder, "part_openings"):
        if (row["book"], row["ym"]) == ("TOTAL", "202403") and row[
            "opening_qty"
        ] is not None:
            openings[row["part_no"], row["cm"]].append(row["opening_qty"])
    for row in read_movements_with_valid_keys(awkward_folder):
        sign = {"RECEIPT": 1, "ISSUE": -1}.get(row["ledger"])
        if sign and row["qty"] is not None and row["move_ymd"].startswith("202403"):
            net_changes[row["part_no"], row["cm"]][row["posted_at"]] += (
                sign * row["qty"]
            )
    alerts = []
    for key, quantities in openings.items():
        balance = max(quantities)
        for posted_at, change in sorted(net_changes[key].items()):
            if balance >= 0 > balance + change:
                alerts.append([*key, posted_at, balance, balance + change, None])
            elif (
                balance < 0 <= balance + change
                and alerts
                and tuple(alerts[-1][:2]) == key
            ):
                alerts[-1][-1] = posted_at
            balance += change
    stored_df = store.keyed(parts.monthly_table_spec(parts.SHORTAGE_ALERTS, DAY)).read()
    assert collect_sorted_rows(stored_df) == sort_rows(map(tuple, alerts)) != []


def test_alert_is_raised_closed_and_retracted_as_postings_arrive(
    spark, tmp_path, store
):
    sources = FileStreamSources(
        spark,
        write_tables(tmp_path, part_openings=[make_opening_balance_row(5)]),
        tmp_path,
        "part_movements",
    )

    def stream_and_collect_alerts(*postings: tuple[str, int, int]) -> list[tuple]:
        rows = [
            make_movement_row(ledger, "20240301", qty, posted_at=datetime(2024, 3, day))
            for ledger, qty, day in postings
        ]
        sources.deliver("part_movements", rows)
        parts.stream_shortage_alerts(sources.tables, store, DAY).awaitTermination()
        return collect_sorted_rows(
            store.keyed(parts.monthly_table_spec(parts.SHORTAGE_ALERTS, DAY))
            .read()
            .drop("part_no", "cm")
        )

    assert stream_and_collect_alerts(("ISSUE", 2, 3), ("ISSUE", 4, 5)) == [
        (datetime(2024, 3, 5), 3, -1, None)
    ]
    assert stream_and_collect_alerts(("RECEIPT", 1, 9)) == [
        (datetime(2024, 3, 5), 3, -1, datetime(2024, 3, 9))
    ]
    assert stream_and_collect_alerts(("RECEIPT", 1, 5)) == []


@pytest.mark.parametrize(("rows_per_bucket", "files"), [(1_000, 8), (20, 16)])
def test_bucketed_copy_scans_source_once(spark, monkeypatch, rows_per_bucket, files):
    rows = [(f"P{i}",) for i in range(300)] + [("P1",), (None,)]
    read_count = spark.sparkContext.accumulator(0)
    counting_rdd = spark.sparkContext.parallelize(rows, 1).map(
        lambda row: read_count.add(1) or row
    )
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", rows_per_bucket)
    bucketed_copy = buckets.BucketedCopy(
        spark.createDataFrame(counting_rdd, "part_no string"), "part_no"
    )
    all_rows_df = bucketed_copy.near(create_dataframe(spark, "part_no string", rows))
    assert collect_sorted_rows(all_rows_df) == sort_rows(rows)
    assert len(all_rows_df.inputFiles()) == files
    assert read_count.value == len(rows)


def test_alerts_count_duplicates_and_skip_null_keys_or_quantities(
    spark, tmp_path, store
):
    openings = [
        make_opening_balance_row(5),
        make_opening_balance_row(3),
        make_opening_balance_row(None),
        make_opening_balance_row(0, "Q"),
        make_opening_balance_row(0, None),
        make_opening_balance_row(0, cm=None),
    ]
    sources = FileStreamSources(
        spark,
        write_tables(tmp_path, part_openings=openings),
        tmp_path,
        "part_movements",
    )
    null_key_rows = [
        make_movement_row("ISSUE", "20240301", 9, None),
        make_movement_row("ISSUE", "20240301", 9, cm=None),
    ]
    for rows in (
        [
            make_movement_row("ISSUE", "20240301", 3),
            make_movement_row("ISSUE", "20240301", 3),
            make_movement_row("ISSUE", "20240301", 1, "Q"),
        ],
        [
            make_movement_row("RECEIPT", "20240301", 1, posted_at="2024-03-02"),
            make_movement_row("ISSUE", "20240301", None, "Q"),
        ],
        [],
    ):
        sources.deliver("part_movements", rows + null_key_rows)
        parts.stream_shortage_alerts(sources.tables, store, DAY).awaitTermination()
    stored_df = store.keyed(parts.monthly_table_spec(parts.SHORTAGE_ALERTS, DAY)).read()
    assert collect_sorted_rows(stored_df) == [
        ("P", "A", datetime(2024, 3, 1), 5, -1, datetime(2024, 3, 2)),
        ("Q", "A", datetime(2024, 3, 1), 0, -1, None),
    ]


def test_large_posting_batches_broadcast_only_hot_keys(
    spark, tmp_path, store, monkeypatch
):
    part_numbers = [f"P{i}" for i in range(60_000)]
    plans = []
    hot_key_dfs = []
    data_dir = write_tables(
        tmp_path,
        part_openings=[
            make_opening_balance_row(5, part_no) for part_no in part_numbers
        ],
    )
    sources = FileStreamSources(spark, data_dir, tmp_path, "part_movements")
    for ledger, posted_at in [("ISSUE", "2024-03-02"), ("RECEIPT", "2024-03-03")]:
        sources.deliver(
            "part_movements",
            [
                make_movement_row(ledger, "20240301", 6, part_no, posted_at=posted_at)
                for part_no in part_numbers
            ],
        )

    def recording_foreach_batch(
        writer, write_batch, original_foreach_batch=DataStreamWriter.foreachBatch
    ):
        def write_and_record(batch_df, batch_id):
            with recorded_plans() as write_plans:
                write_batch(batch_df, batch_id)
            plans.extend(write_plans)

        return original_foreach_batch(writer, write_and_record)

    def record_hot_keys(df, hot_keys_df):
        hot_key_dfs.append(hot_keys_df)
        return skew.with_slices(df, hot_keys_df)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", recording_foreach_batch)
    monkeypatch.setattr(joins, "with_slices", record_hot_keys)
    parts.stream_shortage_alerts(sources.tables, store, DAY).awaitTermination()

    # A plan lists each scan just before the operators that read from it.
    before_broadcasts = re.split(r"\(\d+\) BroadcastExchange\n", "".join(plans))[:-1]
    broadcast_sources = {
        re.findall(r"Location: .*", section)[-1].rpartition("/")[2]
        for section in before_broadcasts
    }
    assert (
        broadcast_sources
        == {
            f"{hot_keys_df.inputFiles()[0].split('/')[-2]}]"
            for hot_keys_df in hot_key_dfs
        }
        != set()
    )
    stored_df = store.keyed(parts.monthly_table_spec(parts.SHORTAGE_ALERTS, DAY)).read()
    assert collect_sorted_rows(stored_df) == sorted(
        (part_no, "A", datetime(2024, 3, 2), 5, -1, datetime(2024, 3, 3))
        for part_no in part_numbers
    )


def test_on_time_load_retracts_overdue_delivery(awkward_folder, store, replay):
    due_by = date(2024, 3, 10)
    replay(
        goods.stream_overdue_deliveries,
        ["delivery_headers", "delivery_loads"],
        due_by,
        COMPANY,
    )
    load_times = group_times_by_delivery(awkward_folder, "delivery_loads", "loaded_at")
    overdue = []
    for delivery_key, timestamps in group_times_by_delivery(
        awkward_folder, "delivery_headers", "delivery_at", company=COMPANY
    ).items():
        due_date = timestamps[0].date()
        first_loaded_at = load_times.get(delivery_key, [None])[0]
        if due_date <= due_by and first_loaded_at is None:
            overdue.append((*delivery_key, due_date, "not_loaded", None, None))
        elif due_date <= due_by and first_loaded_at.date() > due_date:
            overdue.append(
                (
                    *delivery_key,
                    due_date,
                    "loaded_late",
                    first_loaded_at,
                    (first_loaded_at.date() - due_date).days,
                )
            )
    assert (
        collect_sorted_rows(store.keyed(goods.OVERDUE_DELIVERIES).read())
        == sort_rows(overdue)
        != []
    )


def test_loading_sessions_match_reference_sessionization(awkward_folder, store, replay):
    replay(goods.stream_loading_sessions, ["delivery_loads"])
    sessions = []
    for delivery_key, timestamps in group_times_by_delivery(
        awkward_folder, "delivery_loads", "loaded_at"
    ).items():
        for prev_ts, ts in zip([None, *timestamps], timestamps):
            if prev_ts is None or ts - prev_ts > timedelta(minutes=60):
                sessions.append([*delivery_key, ts, ts, 0])
            sessions[-1][3:] = [ts, sessions[-1][4] + 1]
    assert collect_sorted_rows(store.keyed(goods.LOADING_SESSIONS).read()) == sort_rows(
        map(tuple, sessions)
    )


def test_late_arriving_load_merges_two_stored_sessions(
    spark, empty_folder, tmp_path, store
):
    sources = FileStreamSources(spark, empty_folder, tmp_path, "delivery_loads")
    for load_times, expected_counts in [
        (["08:00", "10:00", "11:00:00.000001"], [(1,), (1,), (1,)]),
        (["09:00"], [(1,), (3,)]),
    ]:
        sources.deliver(
            "delivery_loads", [load(f"2024-03-05 {time}") for time in load_times]
        )
        goods.stream_loading_sessions(sources.tables, store).awaitTermination()
        assert (
            collect_sorted_rows(
                store.keyed(goods.LOADING_SESSIONS).read(), "load_count"
            )
            == expected_counts
        )
