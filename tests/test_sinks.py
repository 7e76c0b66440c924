"""Tests for partitioned and keyed tables, including interrupted and concurrent writes."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from bincard.sinks.buckets import BUCKET_COLUMN, MAX_BUCKETS, write_buckets
from bincard.sinks.keyed import KeyedTable, unused_folders
from bincard.sinks.layout import TableSpec
from bincard.sinks.store import (
    DatabaseTableMapping,
    Store,
    append_rows,
    replace_day,
    replace_day_if_rows,
    target_scan,
)
from tests.support import (
    configured,
    create_partially_failing_df,
    create_dataframe,
    create_test_database,
    collect_sorted_rows,
)

DAILY_LAYOUT = TableSpec("daily", "day date, code string, qty int", keys=("day",))
KEYED_LAYOUT = TableSpec("keyed", "code string, qty int", keys=("code",))
D19, D20 = date(2024, 3, 19), date(2024, 3, 20)
EXISTING_ROWS = [(D19, "a", 1), (D20, "a", 2), (D20, "it's", 3)]


@pytest.fixture(params=["files", "database"])
def any_store(request, spark, tmp_path):
    table_mappings = {
        layout.name: DatabaseTableMapping(create_test_database(), layout.name)
        for layout in (DAILY_LAYOUT, KEYED_LAYOUT)
    }
    return Store(
        spark, str(tmp_path), table_mappings if request.param == "database" else {}
    )


@pytest.fixture
def daily(spark, any_store):
    table = any_store.partitioned(DAILY_LAYOUT)
    append_rows(create_dataframe(spark, DAILY_LAYOUT.columns, EXISTING_ROWS), table)
    return table


def test_target_is_empty_with_declared_schema_before_first_write(any_store):
    for table in (any_store.partitioned(DAILY_LAYOUT), any_store.keyed(KEYED_LAYOUT)):
        assert (
            target_scan(table).schema.simpleString()
            == table.layout.schema.simpleString()
        )
        assert target_scan(table).isEmpty()


def test_append_preserves_duplicates(spark, daily):
    append_rows(create_dataframe(spark, DAILY_LAYOUT.columns, EXISTING_ROWS), daily)
    assert collect_sorted_rows(daily.read()) == sorted(EXISTING_ROWS * 2)


def test_append_ignores_uncommitted_files_from_interrupted_write(spark, store):
    table = store.partitioned(DAILY_LAYOUT)
    df = create_dataframe(spark, DAILY_LAYOUT.columns, EXISTING_ROWS)
    df.write.partitionBy("day").parquet(
        f"{table.folder.path}/_temporary/0/task_20240320060000_0001_m_000000"
    )
    append_rows(df, table)
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS


def test_replace_day_is_idempotent_and_preserves_other_partitions(spark, daily):
    df = create_dataframe(spark, DAILY_LAYOUT.columns, [(D20, "b", 9)])
    assert (
        replace_day(df.drop("day"), daily, D20),
        replace_day_if_rows(df, daily),
    ) == (1, 1)
    assert collect_sorted_rows(daily.read()) == [(D19, "a", 1), (D20, "b", 9)]


def test_empty_input_preserves_or_clears_partition_by_overwrite_policy(spark, daily):
    replace_day_if_rows(DAILY_LAYOUT.no_rows(spark), daily)
    assert collect_sorted_rows(daily.read()) == EXISTING_ROWS
    replace_day(DAILY_LAYOUT.no_rows(spark), daily, D20)
    assert collect_sorted_rows(daily.read()) == EXISTING_ROWS[:1]


def test_clear_removes_partition_in_dynamic_overwrite_mode(spark, daily):
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        daily.clear([D19, date(2024, 3, 21)])
    assert collect_sorted_rows(daily.read()) == EXISTING_ROWS[1:]


def test_failed_overwrite_preserves_existing_partition(spark, daily):
    with pytest.raises(Exception, match="stopped"):
        replace_day(create_partially_failing_df(spark), daily, D20)
    assert collect_sorted_rows(daily.read()) == EXISTING_ROWS


def test_upsert_is_atomic(spark, any_store):
    def upsert(df):
        any_store.keyed(KEYED_LAYOUT).upsert(df, on_update={}, on_insert={})

    upsert(create_dataframe(spark, KEYED_LAYOUT.columns, [("1", 1), ("a", 1)]))
    with pytest.raises(Exception, match="stopped"):
        upsert(create_partially_failing_df(spark))
    upsert(create_dataframe(spark, KEYED_LAYOUT.columns, [("a", 2), ("b", 3)]))
    assert collect_sorted_rows(any_store.keyed(KEYED_LAYOUT).read()) == [
        ("1", 1),
        ("a", 2),
        ("b", 3),
    ]


@pytest.mark.parametrize("buckets", [1, 8])
def test_compaction_preserves_updates_and_deletes(spark, store, buckets):
    table = KeyedTable(
        store.folder / "keyed", KEYED_LAYOUT, max_folders=3, min_buckets=buckets
    )
    expected = {f"old{i}": i for i in range(100)}
    table.put(create_dataframe(spark, KEYED_LAYOUT.columns, list(expected.items())))
    for step in range(8):
        changes = {None: step, f"k{step % 3}": step, f"k{(step + 1) % 3}": -1}
        table.put(
            create_dataframe(spark, KEYED_LAYOUT.columns, list(changes.items())),
            remove_if="qty < 0",
        )
        expected = {code: qty for code, qty in (expected | changes).items() if qty >= 0}
        assert dict(collect_sorted_rows(store.keyed(KEYED_LAYOUT).read())) == expected
    unused_paths = unused_folders(store.folder / "keyed")
    assert len(unused_paths) == 6 if buckets == 1 else len(unused_paths) > 6
    assert not [
        file
        for file in table.read().inputFiles()
        if any(f"{path}/" in file for path in unused_paths)
    ]


def test_single_key_read_and_compaction_use_one_bucket(spark, store):
    table = KeyedTable(store.folder / "keyed", KEYED_LAYOUT, max_folders=2)
    single_key_df = create_dataframe(spark, KEYED_LAYOUT.columns, [("7", 0)])
    table.put(spark.range(800).selectExpr("string(id) AS code", "1 AS qty"))
    assert (
        len(table.read(matching=single_key_df).inputFiles())
        == 1
        < len(table.read().inputFiles())
    )
    appended_count = table.put(single_key_df)
    compacted_count = table.put(single_key_df)
    assert appended_count == 1 and 50 < compacted_count < 150


def test_bucket_count_grows_with_table_size(spark, store, monkeypatch):
    monkeypatch.setattr("bincard.sinks.buckets.ROWS_PER_BUCKET", 30)
    table = store.keyed(KEYED_LAYOUT)
    table.put(spark.range(400).selectExpr("string(id) AS code", "1 AS qty"))
    table.put(
        create_dataframe(spark, KEYED_LAYOUT.columns, [("7", 5), ("8", -1)]),
        remove_if="qty < 0",
    )
    assert len(table.read().inputFiles()) == 16 and table.read().count() == 399
    assert collect_sorted_rows(
        table.read(
            matching=create_dataframe(spark, KEYED_LAYOUT.columns, [("7", 0), ("8", 0)])
        )
    ) == [("7", 5)]


def test_rewriting_all_keys_keeps_read_amplification_bounded(spark, store):
    table = store.keyed(KEYED_LAYOUT)
    for qty in range(7):
        table.put(
            create_dataframe(spark, KEYED_LAYOUT.columns, [("a", qty), ("b", qty)])
        )
        assert len({file.rsplit("/", 2)[0] for file in table.read().inputFiles()}) <= 3
    assert collect_sorted_rows(table.read()) == [("a", 6), ("b", 6)]


def test_read_by_keys_returns_latest_rows(spark, store):
    table = store.keyed(KEYED_LAYOUT)
    table.put(
        create_dataframe(spark, KEYED_LAYOUT.columns, [("a", 1), ("b", 1), ("c", 1)])
    )
    table.put(
        create_dataframe(spark, KEYED_LAYOUT.columns, [("a", 2), ("b", -1)]),
        remove_if="qty < 0",
    )
    assert collect_sorted_rows(
        table.read(
            matching=create_dataframe(spark, KEYED_LAYOUT.columns, [("a", 1), ("b", 1)])
        )
    ) == [("a", 2)]


def test_progress_and_rows_are_committed_atomically(spark, store):
    store.keyed(KEYED_LAYOUT).put(
        create_dataframe(spark, KEYED_LAYOUT.columns, [("a", 1)]), progress={"load": 1}
    )
    with pytest.raises(Exception, match="stopped"):
        store.keyed(KEYED_LAYOUT).put(
            create_partially_failing_df(spark), progress={"load": 2}
        )
    table = store.keyed(KEYED_LAYOUT)
    assert (table.progress, collect_sorted_rows(table.read())) == (
        {"load": 1},
        [("a", 1)],
    )


def test_reads_are_snapshot_isolated_and_stale_writes_fail(spark, store):
    df = create_dataframe(spark, KEYED_LAYOUT.columns, [("a", 1)])
    store.keyed(KEYED_LAYOUT).put(df)
    stale_table = store.keyed(KEYED_LAYOUT)
    store.keyed(KEYED_LAYOUT).put(df.withColumn("qty", lit(2)))
    assert collect_sorted_rows(stale_table.read()) == [("a", 1)]
    with pytest.raises(FileExistsError):
        stale_table.put(df.withColumn("qty", lit(3)))
    assert collect_sorted_rows(store.keyed(KEYED_LAYOUT).read()) == [("a", 2)]


@pytest.mark.parametrize(
    ("keys", "buckets"), [(0, 8), (5_000, 1), (5_000, 64), (40, MAX_BUCKETS)]
)
def test_write_buckets_returns_exact_row_count_per_bucket(
    spark, tmp_path, keys, buckets
):
    df = spark.range(3 * keys).selectExpr(f"least(id, {keys}) AS key")
    row_counts = write_buckets(df, "key", buckets, f"{tmp_path}/rows")
    stored_df = spark.read.schema(f"key long, {BUCKET_COLUMN} int").parquet(
        f"{tmp_path}/rows"
    )
    assert row_counts == dict(stored_df.groupBy(BUCKET_COLUMN).count().collect())
    assert sum(row_counts.values()) == 3 * keys
