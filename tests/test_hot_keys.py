"""Test that skew handling distributes a hot key (a third of all rows) across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, expr, spark_partition_id, xxhash64
from bincard.operators import skew
from bincard.operators.joins import expand_lines, join_all, salted_join
from bincard.operators.running import add_running_aggregates
from tests.support import assert_results_equal, configured

ROW_COUNT = 120_000


@pytest.fixture
def facts(spark):
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with configured(spark, shuffle_conf):
        key_expr = "CASE WHEN id % 3 = 0 THEN -1 ELSE nullif(id % 1000, 1) END AS key"
        yield spark.range(ROW_COUNT, numPartitions=16).selectExpr(key_expr, "id")


def compute_checksum(df) -> tuple:
    return tuple(df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first())


def get_max_rows_per_task(df) -> int:
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        F.count("*"), bit_xor(xxhash64(*df.columns))
    )
    return max(count for _, count, _ in partition_stats_df.collect())


def test_salted_join_distributes_hot_key(facts, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 1000)
    counts_df = facts.where("key <> 7").groupBy("key").count()
    salted_df = salted_join(
        facts, counts_df, ["key"], skew.find_hot_keys(counts_df, ["key"], "count")
    )
    baseline_df = facts.join(counts_df, "key", "left")
    assert compute_checksum(salted_df) == compute_checksum(baseline_df)
    assert (
        get_max_rows_per_task(salted_df)
        < ROW_COUNT / 8
        < ROW_COUNT / 3
        < get_max_rows_per_task(baseline_df)
    )


def test_expand_lines_distributes_hot_key_and_drops_unmatched_header_replicas(
    spark, facts, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 1000)
    headers_df = spark.range(2100).selectExpr(
        "nullif(id DIV 2 - 2, 5) AS key", "id AS header"
    )
    salted_df = expand_lines(headers_df, facts, ["key"])
    baseline_df = headers_df.join(facts, "key", "left")
    assert compute_checksum(salted_df) == compute_checksum(baseline_df)
    assert (
        get_max_rows_per_task(salted_df)
        < ROW_COUNT / 4
        < ROW_COUNT * 2 / 3
        < get_max_rows_per_task(baseline_df)
    )


def test_salted_join_distributes_hot_key_from_single_partition(facts, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 1000)
    counts_df = facts.groupBy("key").count()
    salted_df = salted_join(
        facts.repartition(1),
        counts_df,
        ["key"],
        skew.find_hot_keys(counts_df, ["key"], "count"),
    )
    assert get_max_rows_per_task(salted_df) < ROW_COUNT / 8


def test_join_all_matches_left_joins_with_shared_hot_keys_and_null_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 3)
    base_df, first_df, second_df = (
        spark.range(size).selectExpr(
            f"nullif(pmod(hash(id, {size}), {key_count}), 0) AS key", f"id AS {name}"
        )
        for name, size, key_count in (("row", 40, 7), ("one", 25, 5), ("other", 20, 3))
    )
    lookup_df = base_df.where("key <> 2").groupBy("key").count()
    baseline_df = (
        base_df.join(lookup_df, "key", "left")
        .join(first_df, "key", "left")
        .join(second_df, "key", "left")
    )
    assert_results_equal(
        join_all(base_df, [first_df, second_df], ["key"], [lookup_df]), baseline_df
    )


def test_running_total_distributes_hot_key(facts):
    hot_keys_df = skew.find_hot_keys(facts, ["key"])
    bucketed_df = add_running_aggregates(
        facts,
        ["key"],
        [expr("id DIV 1000")],
        ["id"],
        hot=hot_keys_df,
        total=(F.sum, "id"),
    )
    baseline_df = facts.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert compute_checksum(bucketed_df) == compute_checksum(baseline_df)
    assert (
        get_max_rows_per_task(bucketed_df)
        < ROW_COUNT / 8
        < ROW_COUNT / 3
        < get_max_rows_per_task(baseline_df)
    )


def test_hot_keys_are_capped_and_include_most_frequent_key(facts, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 1)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 5)
    salt_buckets_by_key = dict(skew.find_hot_keys(facts, ["key"]).collect())
    assert (
        len(salt_buckets_by_key) == 5
        and salt_buckets_by_key[-1] == skew.MAX_SALT_BUCKETS
    )
