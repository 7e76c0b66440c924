"""Tests for report query costs (scans, shuffles and candidate pairs), assuming no table can be broadcast."""

import random
import re
from fractions import Fraction

import pytest

from bincard import catalog
from bincard.operators import overlap
from bincard.periods import Period
from bincard.plans.audits.doubts import slip_lines
from tests.support import (
    DAY,
    configured,
    create_dataframe,
    get_query_plan,
    recorded_plans,
)


@pytest.fixture
def plans(spark, awkward_folder):
    def get_report_plans(name: str) -> str:
        with configured(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ), recorded_plans() as write_plans:
            result_df = catalog.reports()[name](spark, awkward_folder)
            return "".join([*write_plans, get_query_plan(result_df)])

    return get_report_plans


def test_audit_period_filter_is_pushed_down(given):
    plan = get_query_plan(slip_lines(given(), Period.month_of(DAY)))
    assert re.search("PushedFilters: .*move_ymd,2024.*posted_at", plan)


@pytest.mark.parametrize("density", [0.5, 0.25])
def test_candidate_pairs_scale_linearly_with_items_in_large_baskets(
    spark, monkeypatch, density
):
    def count_candidate_pairs(num_items: int) -> int:
        rng, candidate_dfs = random.Random(1), []

        def record_candidates(*args):
            candidate_dfs.append(generate_candidates(*args))
            return candidate_dfs[-1]

        monkeypatch.setattr(overlap, "_rivals", record_candidates)
        rows = [
            (basket, item)
            for basket in range(40)
            for item in range(num_items)
            if rng.random() < density
        ]
        overlap.overlap_links(
            create_dataframe(spark, "basket int, item int", rows), 3, Fraction(1, 4)
        )
        return sum(pairs_df.count() for pairs_df in candidate_dfs)

    generate_candidates = overlap._rivals
    assert count_candidate_pairs(2_000) < 2.5 * count_candidate_pairs(1_000)
