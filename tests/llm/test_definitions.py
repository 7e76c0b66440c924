"""Test the corpus reports on sample data: compare with reference SQL where possible, and check query plans."""

import duckdb
import pytest

from bincard import catalog
from bincard.llm import reports
from tests.support import assert_results_equal, recorded_plans, get_sample_data_dir


@pytest.mark.parametrize(
    "report", [reports.benchmark_overlap, reports.near_duplicate_components]
)
def test_report_matches_reference_sql(spark, report):
    data_dir = get_sample_data_dir("sf0.001")
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        assert_results_equal(
            report(spark, data_dir),
            conn.sql(catalog.read_reference_sql(report)).to_arrow_table(),
        )


@pytest.mark.parametrize(
    "report", [reports.url_verdicts, reports.license_mentions, reports.quality_verdicts]
)
def test_filter_plans_have_no_python_udfs_or_cross_joins(spark, report):
    with recorded_plans() as plans:
        report(spark, get_sample_data_dir("sf0.001")).write.format("noop").mode(
            "overwrite"
        ).save()
    for operator in (
        "EvalPython",
        "InArrow",
        "InPandas",
        "ExistingRDD",
        "CartesianProduct",
        "NestedLoopJoin",
    ):
        assert operator not in "".join(plans)
