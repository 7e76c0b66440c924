"""Compare sketches with exact results and evaluate ML models on held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, log1p, sqrt, trim

from bincard.catalog import read_reference_sql
from bincard.plans.estimates import reports
from bincard.plans.estimates.sketches import approx_active_parts, approx_busiest_parts
from bincard.sources.tables import Tables
from tests.support import (
    assert_results_equal,
    parse_booking_date,
    make_movement_row,
    collect_sorted_rows,
    run_sql,
    get_sample_data_dir,
    read_trimmed_rows,
)


@pytest.fixture(params=["awkward", "sf0.01"])
def folder(request, awkward_folder):
    return (
        awkward_folder
        if request.param == "awkward"
        else get_sample_data_dir(request.param)
    )


@pytest.fixture
def sample(spark):
    return dict(Tables.in_folder(spark, get_sample_data_dir("sf0.01")))


def compute_roc_auc(scores_and_labels: list[tuple[float, bool]]) -> float:
    negative_scores = sorted(score for score, label in scores_and_labels if not label)
    concordant_counts = [
        (bisect_left(negative_scores, score) + bisect_right(negative_scores, score)) / 2
        for score, label in scores_and_labels
        if label
    ]
    return sum(concordant_counts) / len(concordant_counts) / len(negative_scores)


def test_approx_active_parts_are_close_to_exact_counts(spark, folder):
    groups = defaultdict(list)
    for row in read_trimmed_rows(folder, "part_movements"):
        day = parse_booking_date(row["move_ymd"])
        warehouse = row["warehouse"]
        if day and row["part_no"] and None not in (row["cm"], warehouse):
            week = day - timedelta(day.weekday())
            for group in [
                ("warehouse_week", warehouse, week),
                ("warehouse", warehouse, None),
                ("week", None, week),
                ("all", None, None),
            ]:
                groups[group].append((row["part_no"], row["cm"]))
    estimates = collect_sorted_rows(reports.approx_active_parts(spark, folder))
    assert {row[:3]: row[3] for row in estimates} == {
        group: len(keys) for group, keys in groups.items()
    }
    assert all(
        row[4] == pytest.approx(len(set(groups[row[:3]])), rel=0.05, abs=2)
        for row in estimates
    )


def test_delay_quantiles_are_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    for row in read_trimmed_rows(folder, "part_movements"):
        if day := parse_booking_date(row["move_ymd"]):
            delay = row["posted_at"] - datetime.combine(day, time.min)
            groups[row["ledger"], row["warehouse"]].append(
                delay // timedelta(seconds=1)
            )
    estimates = collect_sorted_rows(reports.approx_posting_delays(spark, folder))
    assert {row[:2]: row[2:4] for row in estimates} == {
        group: (len(delays), max(delays)) for group, delays in groups.items()
    }
    for row in estimates:
        delays = sorted(groups[row[:2]])
        rank_tolerance = 0.002 * len(delays) + 1
        for quantile, value in zip((0.5, 0.95, 0.99), row[4:]):
            assert value in delays
            assert (
                bisect_left(delays, value) + 1 - rank_tolerance
                <= quantile * len(delays)
                <= bisect_right(delays, value) + rank_tolerance
            )


def test_approx_busiest_parts_finds_and_counts_heavy_hitters(spark, folder):
    counts = Counter(
        (row["ledger"], row["part_no"])
        for row in read_trimmed_rows(folder, "part_movements")
        if row["part_no"]
    )
    ledger_sizes = Counter(ledger for ledger, _ in counts.elements())
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(reports.approx_busiest_parts(spark, folder))
    }
    assert {
        key for key, count in counts.items() if count >= 0.004 * ledger_sizes[key[0]]
    } <= set(estimates)
    for key, (ledger_rows, estimate) in estimates.items():
        assert ledger_rows == ledger_sizes[key[0]]
        assert (
            counts[key] >= 0.002 * ledger_rows
            and abs(estimate - counts[key]) <= 0.001 * ledger_rows
        )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    part_no_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 240 = 1 THEN 'warm' ELSE string(id) END AS part_no"
    constants = [
        "'ISSUE' AS ledger",
        "'A' AS cm",
        "'W1' AS warehouse",
        "'20240305' AS move_ymd",
    ]
    tables = {
        "part_movements": spark.range(960_000, numPartitions=8).selectExpr(
            part_no_expr, *constants
        )
    }
    heavy_hitters = dict(
        collect_sorted_rows(approx_busiest_parts(tables), "part_no", "estimated_rows")
    )
    assert heavy_hitters == pytest.approx({"hot": 320_000, "warm": 4_000}, abs=960)
    assert [
        key_count
        for (key_count,) in collect_sorted_rows(
            approx_active_parts(tables), "active_keys"
        )
    ] == pytest.approx([636_002] * 4, rel=0.05)


KNOWN_COLUMNS = {
    reports.part_demand_forecast: "usage_around_forecast",
    reports.stockout_risk: "stockout_outcomes",
    reports.late_loading_risk: "late_loading_outcomes",
    reports.part_usage_segments: "usage_features",
}


@pytest.mark.parametrize("report", KNOWN_COLUMNS)
def test_scored_rows_match_reference_sql(spark, awkward_folder, report):
    scored_df = report(spark, awkward_folder)
    prediction_col = scored_df.columns[-1]
    assert_results_equal(
        scored_df.drop(prediction_col),
        run_sql(awkward_folder, read_reference_sql(report, KNOWN_COLUMNS[report])),
    )
    upper_bound = {"risk": 1, "segment": 5, "forecast_qty": 1e300}[prediction_col]
    assert all(
        0 <= value <= upper_bound
        for (value,) in collect_sorted_rows(scored_df, prediction_col)
    )


def build_point_in_time_tables(tables: dict) -> dict:
    """Return the tables with part movements cut off at 2024-03-17 and repartitioned to change row order."""
    history_df = tables["part_movements"].where("trim(move_ymd) <= '20240317'")
    return tables | {"part_movements": history_df.repartition(5, "posted_at")}


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample):
    forecast_df = reports.part_demand_forecast(spark, sample)
    naive_rmsle, model_rmsle = forecast_df.select(
        *(
            sqrt(avg(F.pow(log1p(name) - log1p("actual_qty"), 2)))
            for name in ("naive_qty", "forecast_qty")
        )
    ).first()
    assert model_rmsle <= 0.95 * naive_rmsle
    point_in_time_df = reports.part_demand_forecast(
        spark, build_point_in_time_tables(sample)
    )
    assert collect_sorted_rows(forecast_df.drop("actual_qty")) == collect_sorted_rows(
        point_in_time_df.drop("actual_qty")
    )


def test_stockout_risk_ranks_held_out_parts_without_data_leakage(spark, sample):
    risks_df = reports.stockout_risk(spark, sample)
    assert compute_roc_auc(collect_sorted_rows(risks_df, "risk", "went_short")) >= 0.75
    assert_results_equal(
        risks_df.drop("went_short"),
        reports.stockout_risk(spark, build_point_in_time_tables(sample)).drop(
            "went_short"
        ),
    )


def test_late_loading_risk_ranks_held_out_deliveries_without_data_leakage(
    spark, sample
):
    risks_df = reports.late_loading_risk(spark, sample)
    scores_and_labels = collect_sorted_rows(risks_df, "risk", "was_late")
    assert compute_roc_auc(scores_and_labels) >= 0.68
    assert (
        abs(np.mean([risk - was_late for risk, was_late in scores_and_labels])) <= 0.1
    )

    loads_df = sample["delivery_loads"].withColumns(
        {name: trim(name) for name in ("invoice_no", "order_no")}
    )
    tables_without_outcomes = sample | {
        "delivery_loads": loads_df.join(
            risks_df, ["invoice_no", "order_no"], "left_anti"
        ),
        "delivery_lines": sample["delivery_lines"].select(
            "invoice_no", "order_no", "book", "model", "pallet_type", "qty"
        ),
    }
    assert_results_equal(
        risks_df.drop("was_late"),
        reports.late_loading_risk(spark, tables_without_outcomes).drop("was_late"),
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_have_low_within_cluster_variance_and_ignore_row_order(spark, scale):
    tables = dict(Tables.in_folder(spark, get_sample_data_dir(scale)))
    rows = collect_sorted_rows(reports.part_usage_segments(spark, tables))
    features, segments = np.array([row[2:5] for row in rows]), np.array(
        [row[5] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(6))
    within_cluster_sse = sum(
        features[segments == segment].var(axis=0).sum() * (segments == segment).sum()
        for segment in range(6)
    )
    assert within_cluster_sse <= 0.42 * (features**2).sum()
    shuffled_tables = tables | {
        "part_movements": tables["part_movements"].repartition(5, "posted_at")
    }
    assert rows == collect_sorted_rows(
        reports.part_usage_segments(spark, shuffled_tables)
    )


@pytest.mark.parametrize("kinds", [1, 3])
def test_parts_with_identical_usage_share_a_segment(spark, given, kinds):
    movements = [
        make_movement_row("ISSUE", "20240305", 10 ** (part % kinds), f"P{part}")
        for part in range(12)
    ]
    segments = collect_sorted_rows(
        reports.part_usage_segments(spark, given(part_movements=movements)),
        "log_qty",
        "segment",
    )
    assert len(set(segments)) == len({segment for _, segment in segments}) == kinds
