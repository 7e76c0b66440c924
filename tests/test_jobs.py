"""Test batch jobs: reruns, interruptions, empty input and invalid sources."""

import logging
from datetime import date

import pyarrow.parquet as pq
import pytest
from bincard.jobs.launch import launch_selected_job
from bincard.jobs.ledgers import advance_ledger_totals, close_month, land_part_ledgers
from bincard.run import STANDARD_RUN
from tests.support import (
    make_opening_balance_row,
    product,
    collect_sorted_rows,
    create_source_tables,
)

PREVIOUS_DAY = date(2024, 3, 19)


@pytest.mark.parametrize(
    ("switches", "tables_written"),
    [
        (
            {"realtime": "TRUE", "morning": "TRUE", "goods": "TRUE"},
            ["part_stock_current"],
        ),
        (
            {"realtime": "FALSE", "morning": "TRUE", "goods": "TRUE"},
            ["part_stock_daily"],
        ),
        ({"realtime": "true", "goods": "TRUE"}, ["goods_stock_daily"]),
        ({}, []),
    ],
)
def test_launch_runs_only_first_enabled_job(
    given, store, caplog, switches, tables_written
):
    with caplog.at_level(logging.WARNING):
        launch_selected_job(
            switches,
            given(part_openings=[make_opening_balance_row(1)], models=[product("M1")]),
            store,
            STANDARD_RUN,
        )
    assert store.folder.names() == tables_written
    assert ("no job is selected" in caplog.text) == (not tables_written)
