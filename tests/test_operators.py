"""Tests for filter, join and aggregate operators and the Spark optimizations they enable."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, count, isnull, length, lit, spark_partition_id

from bincard.operators import aggregates, cleaning, filters, joins, merge
from bincard.plans.goods import reports as goods
from bincard.plans.parts import reports as parts
from tests.support import (
    DAY,
    configured,
    create_dataframe,
    get_query_plan,
    collect_sorted_rows,
    get_sample_data_dir,
)


def create_string_df(spark, *values):
    return create_dataframe(spark, "code string", [(value,) for value in values])


def kept(df) -> set:
    return {row[0] for row in df.collect()}


def test_filter_by_codes_ignores_space_padding_and_drops_nulls(spark):
    df = create_string_df(spark, "HQ", "HQ  ", "  HQ ", "HQX", "hq", "HQ\t", "", None)
    assert kept(filters.filter_by_codes(df, {"code": ["HQ"]})) == {
        "HQ",
        "HQ  ",
        "  HQ ",
    }
    assert kept(filters.filter_by_codes(df, {}, exclude={"code": ["HQ"]})) == {
        "HQX",
        "hq",
        "HQ\t",
        "",
    }


def test_filter_by_codes_rejects_string_instead_of_list(spark):
    with pytest.raises(TypeError):
        filters.filter_by_codes(create_string_df(spark), {"code": "HQ"})


def test_month_to_date_compares_trimmed_strings(spark):
    in_range = {
        "20240301",
        "20240320",
        "20240320   ",
        " 20240310",
        "2024031",
        "2024032",
    }
    out_of_range = {
        "20240229",
        "20240321",
        "202403200",
        "20240300",
        "202403",
        " 20240401",
        "  ",
        None,
    }
    assert (
        kept(
            filters.month_to_date(
                create_string_df(spark, *in_range, *out_of_range), "code", DAY
            )
        )
        == in_range
    )


def test_timestamp_filters_include_full_boundary_days(spark):
    iso_timestamps = [
        "2024-02-29 23:59:59.999999",
        "2024-03-01",
        "2024-03-20 23:59:59.999999",
        "2024-03-21",
        "2024-04-01",
    ]
    timestamps = [datetime.fromisoformat(value) for value in iso_timestamps]
    df = create_dataframe(
        spark, "at timestamp_ntz", [(ts,) for ts in [*timestamps, None]]
    )
    assert kept(filters.filter_time_in_run_month(df, "at", DAY)) == set(timestamps[1:4])
    assert kept(filters.filter_as_of(df, "at", DAY)) == set(timestamps[:3])


def test_filter_by_key_patterns_matches_wildcards_and_drops_blank_keys(spark):
    df = create_dataframe(
        spark,
        "part_no string, cm string",
        [("A\\7-😀", "B"), ("A%", " "), (" ", "B"), (None, "B"), ("A", None)],
    )
    assert kept(filters.filter_by_key_patterns(df, {"part_no": "%", "cm": "%"})) == {
        "A\\7-😀",
        "A%",
    }
    assert kept(
        filters.filter_by_key_patterns(df, {"part_no": "A\\7-_", "cm": "_"})
    ) == {"A\\7-😀"}


def test_string_filters_prune_partitions(spark, tmp_path):
    ledger_df = create_dataframe(
        spark,
        "qty int, move_ymd string",
        [(1, "20240229"), (2, "20240305"), (3, "20240321")],
    )
    ledger_df.write.partitionBy("move_ymd").parquet(str(tmp_path / "ledger"))
    # Add corrupt files so the read fails unless both partitions are pruned.
    for day in ("20240229", "20240321"):
        (tmp_path / "ledger" / f"move_ymd={day}" / "broken.parquet").write_text(
            "not parquet"
        )
    stored_df = spark.read.schema(ledger_df.schema).parquet(str(tmp_path / "ledger"))
    assert collect_sorted_rows(filters.month_to_date(stored_df, "move_ymd", DAY)) == [
        (2, "20240305")
    ]


def get_table_scans(report, spark, table: str) -> list[str]:
    sections = get_query_plan(report(spark, get_sample_data_dir("sf0.001"))).split(
        "\n\n"
    )
    return [section for section in sections if f"{table}.parquet" in section]


def test_stock_position_scans_ledger_once_with_predicate_pushdown(spark):
    (scan,) = get_table_scans(parts.part_stock_position, spark, "part_movements")
    assert "GreaterThanOrEqual(move_ymd,20240300~)" in scan
    assert "posted_at" not in scan and "slip_no" not in scan


def test_goods_inventory_pushes_down_company_and_date_filters(spark):
    (scan,) = get_table_scans(goods.goods_inventory, spark, "assortments")
    assert (
        "GreaterThanOrEqual(company,MAIM~)" in scan
        and "LessThan(moved_at,2024-03-21" in scan
    )


def test_skew_join_enables_aqe_skew_handling_unlike_plain_join(spark):
    facts_df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key", "xxhash64(id) AS value"
    )
    counts_df = facts_df.groupBy("key").count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, skew_conf):
        plain_join_df = facts_df.join(counts_df, "key", "left")
        skew_join_df = joins.skew_join(facts_df, counts_df, ["key"])
        summaries = [
            df.selectExpr("count(*)", "bit_xor(xxhash64(*))")
            for df in (plain_join_df, skew_join_df)
        ]
        assert summaries[0].collect() == summaries[1].collect()
        assert [
            "skew=true" in get_query_plan(summary_df) for summary_df in summaries
        ] == [False, True]


def test_split_by_existence_does_not_duplicate_rows(spark):
    matched_df, unmatched_df = joins.split_by_existence(
        create_string_df(spark, "a", "b", "b", None),
        create_string_df(spark, "a", "a", None),
        ["code"],
    )
    assert (collect_sorted_rows(matched_df), collect_sorted_rows(unmatched_df)) == (
        [("a",)],
        [(None,), ("b",), ("b",)],
    )


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark):
    current_df = create_dataframe(
        spark,
        "key string, qty int, area string, note string",
        [("a", 1, "old", None), ("b", 2, None, "x")],
    )
    updates_df = create_dataframe(spark, "key string, qty int", [("b", None), ("c", 3)])
    rules = {"on_update": {"note": lit("changed")}, "on_insert": {"area": lit("new")}}
    changed_rows = [("b", None, None, "changed"), ("c", 3, "new", None)]
    assert collect_sorted_rows(
        merge.upsert(current_df, updates_df, ["key"], **rules)
    ) == [("a", 1, "old", None), *changed_rows]
    assert (
        collect_sorted_rows(
            merge.upsert(current_df, updates_df, ["key"], **rules, changed_only=True)
        )
        == changed_rows
    )


def test_subtotals_distinguish_null_keys_from_rollup_rows(spark):
    totals_df = aggregates.subtotals(
        create_string_df(spark, "a", None, None),
        {"code": ["code"], "all": []},
        rows=count("*"),
    )
    assert collect_sorted_rows(totals_df) == [
        ("all", None, 3),
        ("code", None, 2),
        ("code", "a", 1),
    ]


def test_sort_rows_orders_by_code_point_with_nulls_first(spark):
    values = [None, "", "B", "a", "ｚ", "𝒜"]
    assert [
        row.code
        for row in aggregates.sort_rows(
            create_string_df(spark, *reversed(values)), ["code"]
        ).collect()
    ] == values


def test_sort_rows_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(8_000, numPartitions=8).selectExpr(
        "least(id, 1) AS code"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_ids = (
            aggregates.sort_rows(duplicates_df, ["code"])
            .select(spark_partition_id())
            .collect()
        )
    assert len(set(partition_ids)) > 4


def test_split_rejects_reports_first_reason_and_preserves_all_rows(spark):
    rules = {
        "missing": isnull("code"),
        "short": length("code") < 2,
        "blank": col("code") == "",
    }
    valid_df, rejected_df = cleaning.split_rejects(
        create_string_df(spark, "ok", "", None), rules
    )
    assert (collect_sorted_rows(valid_df), collect_sorted_rows(rejected_df)) == (
        [("ok",)],
        [(None, "missing"), ("", "short")],
    )


def test_add_constant_columns_preserves_timestamp_in_dst_gap(spark):
    constants = {
        "at": datetime(2024, 3, 10, 2, 30),
        "day": date(2024, 3, 10),
        "by": "it's",
    }
    assert collect_sorted_rows(
        cleaning.add_constant_columns(create_string_df(spark, "a"), constants)
    ) == [("a", *constants.values())]


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="slip_no"):
        joins.skew_join(
            create_dataframe(spark, "slip_no int", [(1,)]),
            create_dataframe(spark, "slip_no bigint", [(1,)]),
            ["slip_no"],
        )
