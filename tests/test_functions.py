"""Test column expressions against known inputs and outputs. Malformed strings are synthetic test data."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from bincard.functions import dates, labels, quantities
from bincard.periods import Period, ymd
from bincard.plans.part_ledger import counted_movements
from tests.support import DAY, create_dataframe, make_movement_row, collect_sorted_rows


@pytest.fixture
def check(spark):
    def assert_cases(function, column_types: str, cases: dict) -> None:
        columns = [f"c{index}" for index, _ in enumerate(column_types.split())]
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = create_dataframe(
            spark, ", ".join(map(" ".join, zip(columns, column_types.split()))), rows
        )
        assert (
            dict(
                zip(cases, (row[0] for row in df.select(function(*columns)).collect()))
            )
            == cases
        )

    return assert_cases


def test_real_date(check):
    valid_dates = {
        "20240229": date(2024, 2, 29),
        "00010101": date.min,
        "99991231": date.max,
        "15821010": date(1582, 10, 10),
    }
    invalid_dates = [
        "20230229",
        "19000229",
        "20240431",
        "20241301",
        "20240100",
        "20240001",
        "00000101",
        "2024031",
        "202403011",
    ]
    invalid_dates += [
        "2024-03-05",
        "2024031T",
        "+2024031",
        "2024031\t",
        "\t2024031",
        "20240305\n",
        "２０２４０３０５",
        "",
        None,
    ]
    check(dates.real_date, "string", valid_dates | dict.fromkeys(invalid_dates))


def test_real_date_matches_calendar_for_all_years(spark):
    date_strings_df = spark.range(10_000 * 14 * 33).selectExpr(
        "format_string('%04d%02d%02d', id DIV 462, id DIV 33 % 14, id % 33) AS ymd"
    )
    parsed_df = date_strings_df.withColumn("day", dates.real_date("ymd")).where(
        "day IS NOT NULL"
    )
    summary = parsed_df.selectExpr(
        "count(*)", "bool_and(replace(string(day), '-') = ymd)"
    ).first()
    assert tuple(summary) == (date.max.toordinal(), True)


def test_first_counted_day_matches_string_comparison(given):
    def find_first_counted_day(date_string: str) -> date | None:
        run_days = Period(date(2024, 1, 1), date(2024, 4, 30)).days
        return next(
            (
                day
                for day in run_days
                if ymd(day.replace(day=1)) <= date_string <= ymd(day)
            ),
            None,
        )

    suffixes = [
        "",
        "0",
        "00",
        "01",
        "011",
        "0A",
        "1",
        "1-",
        "15",
        "2",
        "28x",
        "29",
        "29x",
        "3",
        "30",
        "31",
        "310",
        "4",
        "-5",
    ]
    suffixes += ["00x", "09x", "0/x", "/9x", "1é", "é1", "😀"]
    date_strings = [
        prefix + suffix
        for prefix in ("202402", "202403", "2024")
        for suffix in suffixes
    ]
    tables = given(
        part_movements=[
            make_movement_row("ISSUE", date_string, 1) for date_string in date_strings
        ]
    )
    counted_df = counted_movements(tables, Period(date(2024, 1, 1), date(2024, 4, 30)))
    assert dict.fromkeys(date_strings) | dict(
        collect_sorted_rows(counted_df, "move_ymd", "day")
    ) == {
        date_string: find_first_counted_day(date_string) for date_string in date_strings
    }


def test_seconds_between_rounds_down_and_ignores_dst(check):
    start = datetime(2024, 3, 10)
    cases = {
        datetime(2024, 3, 10, 2, 30): 9000,
        datetime(2024, 3, 11, 0, 0, 0, 999_999): 86_400,
    }
    cases |= {datetime(2024, 3, 9, 23, 59, 59, 999_999): -1}
    check(
        lambda end: dates.seconds_between(dates.timestamp_ntz_literal(start), end),
        "timestamp_ntz",
        cases,
    )


def test_part_status(check):
    cases = {
        ("1", None): "OBSOLETE",
        ("2", "20990101"): "DEAD STOCK",
        ("3", "20240320"): "NOT USE 20240320",
    }
    cases |= dict.fromkeys(
        [
            ("3", "20240321"),
            ("3", ""),
            ("3", None),
            ("0", "20240101"),
            (None, "20240101"),
        ],
        " ",
    )
    check(
        lambda code, stop_ymd: labels.part_status(code, stop_ymd, DAY),
        "string string",
        cases,
    )


def test_factory_code_and_transfer_direction(check):
    check(
        labels.factory_code,
        "string",
        {"F01X": "F01", "AB ": None, "😀é1x": "😀é1", None: None},
    )
    check(
        lambda site: labels.transfer_direction(site, "HQ"),
        "string",
        {"HQ": "OUT", "DC": "IN", None: "IN"},
    )


def test_only_reject_balance_defaults_null_opening_to_zero(check):
    check(
        quantities.roll_forward,
        "int int int",
        {(100, 33, 16): 117, (5, None, None): 5, (None, 1, 0): None},
    )
    check(
        quantities.reject_balance,
        "int int int",
        {(2, 4, 5): 1, (None, 4, None): 4, (None, None, None): 0},
    )


def test_ratio_is_null_for_zero_denominator(check):
    check(
        lambda denominator: quantities.ratio(lit(1), denominator),
        "int",
        {4: 0.25, 0: None},
    )
