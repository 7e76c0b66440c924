"""Test audit ranking and discrepancy attribution on ledgers with injected synthetic errors."""

import math
import random
from datetime import date, datetime, timedelta

from bincard.periods import Period
from bincard.plans.audits import reports
from bincard.plans.audits.discrepancies import ALL_CAUSES, explain_stock_discrepancies
from bincard.plans.audits.suspicion import suspicious_posting_scores
from tests.support import (
    make_movement_row,
    make_opening_balance_row,
    collect_sorted_rows,
    read_trimmed_rows,
)

FEBRUARY = Period.month_of(date(2024, 2, 1))


def test_injected_anomalies_rank_highest_with_expected_reason(given):
    rng = random.Random(1)

    def make_posting(part: int, factor=1.0, hour=10, delay=0, **overrides) -> dict:
        day = datetime(2024, 1, 1) + timedelta(
            weeks=rng.randrange(8), days=rng.randrange(5)
        )
        qty = round(10 ** (part % 4) * rng.uniform(0.8, 1.25) * factor, 2)
        defaults = {
            "warehouse": f"W{part % 3}",
            "posted_at": day + timedelta(days=delay, hours=hour),
        }
        return make_movement_row(
            "ISSUE", f"{day:%Y%m%d}", qty, f"P{part}", **defaults | overrides
        )

    # The quantity and warehouse anomalies would be normal values for a different part.
    anomalies = {
        "quantity": make_posting(0, factor=100, slip_no=1),
        "warehouse": make_posting(1, warehouse="W2", slip_no=2),
        "timing": make_posting(2, hour=1, slip_no=3),
        "delay": make_posting(3, delay=35, slip_no=4),
        "status": make_posting(20, slip_no=5),
    }
    movements = [make_posting(part) for part in range(20) for _ in range(40)]
    movements += [
        *anomalies.values(),
        make_posting(4, factor=100, hour=22, delay=14, warehouse="W0", slip_no=6),
    ]
    tables = given(
        part_movements=movements,
        part_master=[{"part_no": "P20", "cm": "A", "status_code": "1"}] * 2,
    )

    ranked_rows = collect_sorted_rows(
        suspicious_posting_scores(tables), "audit_rank", "slip_no", "main_reason"
    )
    assert len(ranked_rows) == len(movements)
    assert ranked_rows[0][:2] == (1, 6)
    assert {row[1:] for row in ranked_rows[1:6]} == {
        (row["slip_no"], reason) for reason, row in anomalies.items()
    }


def test_every_posting_is_scored_and_ranked(spark, awkward_folder):
    scored_rows = collect_sorted_rows(
        reports.suspicious_posting_scores(spark, awkward_folder), "score", "audit_rank"
    )
    assert len(scored_rows) == len(read_trimmed_rows(awkward_folder, "part_movements"))
    scores_desc = [score for score, _ in reversed(scored_rows)]
    assert all(
        math.isfinite(score) and score >= 0 and rank == scores_desc.index(score) + 1
        for score, rank in scored_rows
    )


def test_carry_over_discrepancies_are_attributed_to_postings(given):
    def make_issue(
        part, qty, slip_no, day="20240210", posted_at="2024-02-10", **overrides
    ):
        return make_movement_row(
            "ISSUE", day, qty, part, slip_no=slip_no, posted_at=posted_at, **overrides
        )

    late = {"posted_at": "2024-03-02"}
    cases = {
        "late": (
            100,
            [make_issue("late", 7, 1, **late), make_issue("late", 2, 2, **late)],
        ),
        "doubled": (95, [make_issue("doubled", 5, 3)] * 3),
        "both": (
            95,
            [
                make_issue("both", 5, 4),
                make_issue("both", 5, 4),
                make_issue("both", 30, 5, **late),
            ],
        ),
        "one of two": (
            89,
            [
                make_issue("one of two", 11, 6, **late),
                make_issue("one of two", 4, 7, **late),
            ],
        ),
        "misdated": (94, [make_issue("misdated", 6, 8, day="20240230")]),
        "unkeyed": (97, [make_issue("unkeyed", 3, 9, cm=None)]),
        "inflated": (
            60,
            [make_issue("inflated", 2, slip_no) for slip_no in range(10, 29)]
            + [make_issue("inflated", 200, 29)],
        ),
        "extra": (
            92,
            [
                make_movement_row(
                    "EXTRA", "20240210", 8, "extra", slip_no=30, posted_at="2024-02-10"
                )
            ],
        ),
        "nearly": (99, [make_issue("nearly", 50, 31, **late)]),
        "mystery": (140, [make_issue("mystery", 1, 32, **late)]),
        "fine": (99, [make_issue("fine", 1, 33, **late)]),
    }
    tables = given(
        part_openings=[
            row
            for part, (next_opening_qty, _) in cases.items()
            for row in (
                make_opening_balance_row(100, part, ym="202402"),
                make_opening_balance_row(next_opening_qty, part),
            )
        ],
        part_movements=[row for _, movements in cases.values() for row in movements],
    )
    discrepancies = collect_sorted_rows(
        explain_stock_discrepancies(tables, FEBRUARY),
        "part_no",
        "verdict",
        "causes",
        "residual_qty",
        "closing_slip_no",
    )
    assert {row[0]: row[1:] for row in discrepancies} == {
        "late": ("explained", "late", 0, None),
        "doubled": ("explained", "doubled", 0, None),
        "both": ("explained", "doubled + late", 0, None),
        "one of two": ("explained", "late", 0, 7),
        "misdated": ("explained", "misdated", 0, None),
        "unkeyed": ("explained", "unkeyed", 0, None),
        "inflated": ("explained", "inflated", 0, None),
        "extra": ("explained", "misplaced", 0, None),
        "nearly": ("partly", "late", -1, None),
        "mystery": ("unexplained", "", 41, None),
    }


def test_distinguishes_opening_balance_errors_from_posting_errors(given):
    opening_balances = {
        "twice": [[100], [100, 130], [100]],
        "slip": [[100], [700], [100]],
        "lost": [[100], [90], [90]],
    }
    tables = given(
        part_openings=[
            make_opening_balance_row(qty, part, ym=f"20240{month}")
            for part, months in opening_balances.items()
            for month, quantities in enumerate(months, start=1)
            for qty in quantities
        ],
        part_movements=[
            make_movement_row("ISSUE", "20240210", 4, "twice", posted_at="2024-03-02")
        ],
    )
    discrepancies_df = explain_stock_discrepancies(
        tables, Period(date(2024, 1, 1), FEBRUARY.last)
    )
    assert collect_sorted_rows(
        discrepancies_df, "part_no", "ym", "difference", "causes", "residual_qty"
    ) == [
        ("lost", "202401", -10, "", -10),
        ("slip", "202401", 600, "undone", 0),
        ("slip", "202402", -600, "undone", 0),
        ("twice", "202401", 30, "repeated", 0),
        ("twice", "202402", -26, "late + repeated", 0),
    ]


def test_stock_count_discrepancies_are_attributed_per_warehouse(given):
    counts = {"W1": "40", "W2": "43", "W3": "?", "W4": "-50"}
    openings = [
        make_opening_balance_row(
            50, book="WAREHOUSE", warehouse=warehouse, count_text=text
        )
        for warehouse, text in counts.items()
    ]
    movements = [
        make_movement_row(
            "ISSUE", "20240210", 3, warehouse="w1", slip_no=1, posted_at="2024-02-10"
        ),
        make_movement_row(
            "EXTRA", "20240229", 7, warehouse="W1", slip_no=2, posted_at="2024-03-01"
        ),
    ]
    discrepancies_df = explain_stock_discrepancies(
        given(part_openings=openings, part_movements=movements), FEBRUARY
    )
    assert collect_sorted_rows(
        discrepancies_df, "kind", "ym", "warehouse", "verdict", "causes"
    ) == [
        ("count", "202402", "W1", "explained", "late + misplaced"),
        ("count", "202402", "W2", "unexplained", ""),
        ("count", "202402", "W4", "explained", "sign"),
    ]


def test_discrepancies_are_unique_and_reconcile(spark, awkward_folder):
    discrepancies_df = reports.explain_stock_discrepancies(spark, awkward_folder)
    rows = discrepancies_df.collect()
    assert len({row[:5] for row in rows}) == len(rows)
    assert all(
        row.difference == sum(row[f"{name}_qty"] for name in [*ALL_CAUSES, "residual"])
        for row in rows
    )
    assert all(abs(row.residual_qty) <= abs(row.difference) for row in rows)
    carry_over_by_key = {row[1:4]: row for row in rows if row.kind == "carry_over"}
    for finding in reports.opening_continuity(spark, awkward_folder).collect():
        row = carry_over_by_key[finding[:3]]
        assert row.difference == (finding.next_opening_qty or 0) - (
            finding.closing_qty or 0
        )
        assert (row.causes == "unopened") == (finding.finding != "differs")


def test_posting_with_null_key_is_scored_against_flow_level_baseline(given):
    movements = [
        make_movement_row("ISSUE", "20240301", 9 + i % 3, f"P{i % 5}")
        for i in range(100)
    ]
    movements += [
        make_movement_row("ISSUE", "20240301", 10, None),
        make_movement_row("ISSUE", "20240301", 9000, cm=None),
    ]
    scored_df = suspicious_posting_scores(given(part_movements=movements))
    ranked_rows = collect_sorted_rows(
        scored_df, "audit_rank", "part_no", "cm", "main_reason"
    )
    assert ranked_rows[:2] == [(1, "P", None, "quantity"), (2, None, "A", "key")]
