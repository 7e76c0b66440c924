"""Tests for stock reports against hand-calculated expected values."""

from datetime import date

import pytest

from bincard.plans.audits.omissions import orphan_key_repairs
from bincard.plans.estimates.demand import usage_level_shifts
from bincard.plans.goods.stock import active_models, goods_inventory
from bincard.plans.goods.transfers import site_transfers
from bincard.plans.history.fifo import fifo_issue_matching
from bincard.plans.planning.replenishment import vendor_order_proposals
from bincard.plans.planning.usage import abc_xyz_classes
from bincard.plans.planning.warehouse import warehouse_rebalancing
from bincard.run import STANDARD_RUN
from tests.support import (
    COMPANY,
    DAY,
    SITES,
    load,
    make_movement_row,
    make_opening_balance_row,
    make_pallet_movement_row,
    make_pick_row,
    product,
    collect_sorted_rows,
    share,
)


def build_single_part_tables(cm) -> dict:
    return {
        "part_openings": [
            make_opening_balance_row(100, cm=cm),
            make_opening_balance_row(2, cm=cm, book="REJECT"),
            make_opening_balance_row(60, cm=cm, book="WAREHOUSE", warehouse="W1"),
            make_opening_balance_row(40, cm=cm, book="WAREHOUSE", warehouse="QC"),
        ],
        "part_movements": [
            make_movement_row("RECEIPT", "20240229", 500, cm=cm, warehouse="W1"),
            make_movement_row("RECEIPT", "20240301", 30, cm=cm, warehouse="W1"),
            make_movement_row("RECEIPT", "20240320", -5, cm=cm, warehouse="QC"),
            make_movement_row("RECEIPT", "20240321", 700, cm=cm, warehouse="W1"),
            make_movement_row("RECEIPT", "20240310", 8, cm=cm, warehouse="W2"),
            make_movement_row("ISSUE", "20240305", 20, cm=cm, warehouse="W1"),
            make_movement_row(
                "ISSUE", "20240306", -4, cm=cm, warehouse="QC", reject_flag="R"
            ),
            make_movement_row("EXTRA", "20240307", 10, cm=cm, warehouse="W1"),
        ],
    }


def test_vendor_orders_do_not_round_up_exact_thirds(given):
    tables = given(
        part_openings=[make_opening_balance_row(-9, division="D")],
        supplier_shares=[share("1", 33.3333), share("2", 66.6666)],
    )
    assert collect_sorted_rows(
        vendor_order_proposals(tables, DAY), "vendor_code", "order_qty"
    ) == [("1", 3), ("2", 6)]


def test_abc_xyz_thresholds_apply_to_exact_values(given):
    # These weekly quantities have a mean of 0.4 and a standard deviation of exactly 0.2.
    weekly_usage = [0.1, 0.7, 0.2, 0.6] * 2 + [0.4] * 5
    mondays = [f"{day:%Y%m%d}" for day in STANDARD_RUN.quarter.days[::7]]
    movements = [
        make_movement_row("ISSUE", day, qty / 4)
        for day, qty in zip(mondays, weekly_usage)
    ] * 4 + [make_movement_row("ISSUE", "20240102", 1, "Q")] * 13
    classes_df = abc_xyz_classes(given(part_movements=movements), STANDARD_RUN.quarter)
    assert collect_sorted_rows(classes_df, "part_no", "share_above", "abc", "xyz") == [
        ("P", 0.0, "A", "X"),
        ("Q", 0.8, "B", "Z"),
    ]


def test_fifo_consumes_oldest_supply_even_if_received_after_issue(given):
    movements = [
        make_movement_row("ISSUE", "20240102", 5),
        make_movement_row("ISSUE", "20240103", 4),
        make_movement_row("RECEIPT", "20240110", 3),
    ]
    tables = given(
        part_openings=[make_opening_balance_row(5, ym="202401")],
        part_movements=movements,
    )
    matches = collect_sorted_rows(
        fifo_issue_matching(tables, STANDARD_RUN.quarter),
        "issue_date",
        "receipt_date",
        "qty",
    )
    assert matches == [
        (date(2024, 1, 2), date(2023, 12, 31), 5),
        (date(2024, 1, 3), None, 1),
        (date(2024, 1, 3), date(2024, 1, 10), 3),
    ]


def test_rebalancing_fills_largest_shortfall_first_and_excludes_inspection_stock(given):
    balances = {"W1": -8, "W2": -3, "W3": 6, "WA": 4, "QC": 100}
    tables = given(
        part_openings=[
            make_opening_balance_row(qty, book="WAREHOUSE", warehouse=warehouse)
            for warehouse, qty in balances.items()
        ]
    )
    transfers = collect_sorted_rows(
        warehouse_rebalancing(tables, DAY), "to_warehouse", "from_warehouse", "qty"
    )
    assert transfers == [
        ("W1", "W3", 6),
        ("W1", "WA", 2),
        ("W2", None, 1),
        ("W2", "WA", 2),
    ]


def test_detects_level_shifts_and_ignores_steady_or_erratic_usage(given):
    weekly_usage = {
        "up": [10] * 8 + [40] * 5,
        "ended": [7] * 4,
        "steady": [5] * 13,
        "erratic": [1, 30] * 6,
    }
    mondays = [f"{day:%Y%m%d}" for day in STANDARD_RUN.quarter.days[::7]]
    movements = [
        make_movement_row("ISSUE", day, qty, part_no)
        for part_no in weekly_usage
        for day, qty in zip(mondays, weekly_usage[part_no])
    ]
    shifts_df = usage_level_shifts(
        given(part_movements=movements), STANDARD_RUN.quarter
    )
    assert collect_sorted_rows(
        shifts_df, "part_no", "shift_date", "week_qty_before", "week_qty_after"
    ) == [
        ("ended", date(2024, 1, 29), 7, 0),
        ("up", date(2024, 2, 26), 10, 40),
    ]


def test_goods_inventory_computes_quantity_per_model(given):
    balance_fields = {"company": COMPANY, "ym": "202403", "model": "M1"}
    tables = given(
        models=[
            product("M1"),
            product("M1", model_code="second"),
            product("idle"),
            product("unknown"),
        ],
        stock_balance=[
            balance_fields | {"site": site, "opening_qty": qty}
            for site, qty in [("HQ", 100), ("DC", 20), ("XX", 999)]
        ],
        assortments=[
            make_pallet_movement_row("IN", "2024-03-20 23:00", 30),
            make_pallet_movement_row("IN", "2024-03-20 23:00", None),
            make_pallet_movement_row("IN", "2024-03-21", 50),
            make_pallet_movement_row("IN", "2024-03-05", 9, pallet_no=None),
            make_pallet_movement_row("OUT", "2024-03-02", 5),
            make_pallet_movement_row("OUT", "2024-03-02", None, model="unknown"),
        ],
        delivery_loads=[
            load("2024-02-28"),
            load("2024-03-03"),
            load("2024-03-25"),
            load("2024-03-22", "I2"),
        ],
        delivery_lines=[make_pick_row(40), make_pick_row(70, "I2")],
    )
    inventory_df = goods_inventory(tables, DAY, COMPANY, SITES)
    assert collect_sorted_rows(inventory_df) == [
        ("M1", 105),
        ("M1", 105),
        ("idle", 0),
        ("unknown", None),
    ]


def test_active_models_are_sorted_by_name(given):
    models_df = active_models(
        given(models=[product(name) for name in ["b", " c", None, "B", "a"]])
    )
    assert [row.model for row in models_df.collect()] == [None, "B", "a", "b", "c"]


def test_site_transfers_are_sorted_by_receipt_time(given):
    completed_transfer = {
        "from_site": "HQ",
        "transfer_status": "Transfered",
        "receive_status": "Received",
    }
    transfers = [
        completed_transfer
        | {
            "transfer_no": str(hour),
            "received_at": f"2024-03-05 {hour:02}:00",
            "transfer_lines": lines,
        }
        for hour, lines in [
            (9, [{"qty": 1}, None]),
            (7, []),
            (11, [{"qty": 2}]),
            (8, [{"qty": 3}]),
        ]
    ]
    lines = site_transfers(given(transfers=transfers), DAY, "HQ").collect()
    assert [(row.transfer_no, row.qty) for row in lines] == [
        (None, None),
        ("8", 3),
        ("9", 1),
        ("9", None),
        ("11", 2),
    ]


def test_orphan_key_repairs_suggests_expected_action_per_key(given):
    openings = [
        make_opening_balance_row(1, "P1"),
        make_opening_balance_row(1, "P2"),
        make_opening_balance_row(1, "P2", cm="B"),
    ]
    keys = [
        ("P1", "A"),
        ("p1", "a"),
        ("P1", None),
        ("P2", None),
        ("P3", "A"),
        ("P4", "A"),
    ]
    tables = given(
        part_openings=openings * 2,
        part_master=[{"part_no": "P3", "cm": "A"}] * 2,
        part_movements=[
            make_movement_row("ISSUE", "20240305", 2, *key) for key in keys
        ],
    )
    assert collect_sorted_rows(orphan_key_repairs(tables, DAY)) == [
        ("P1", None, 1, -2, "rekey", "P1", "A"),
        ("P2", None, 1, -2, "choose_key", None, None),
        ("P3", "A", 1, -2, "add_opening", None, None),
        ("P4", "A", 1, -2, "add_part", None, None),
        ("p1", "a", 1, -2, "rekey", "P1", "A"),
    ]
