from datetime import date, timedelta

import pytest
from hypothesis import given, strategies

from bincard.periods import Period, last_sunday, ym, ymd

days = strategies.dates(date(1900, 1, 1), date(2200, 1, 1))


def test_date_strings_are_zero_padded():
    assert (ymd(date.min), ym(date(2024, 3, 5))) == ("00010101", "202403")


def test_months_and_quarters_respect_leap_years():
    assert Period.month_of(date(2024, 2, 10)).length == 29
    assert Period.month_of(date(2100, 2, 10)).length == 28
    assert Period.quarter_of(date(2023, 12, 31)) == Period(
        date(2023, 10, 1), date(2023, 12, 31)
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError):
        Period(date(2024, 3, 2), date(2024, 3, 1))


@given(days, strategies.integers(1, 400), strategies.integers(1, 100))
def test_split_covers_period_with_bounded_chunks(end_date, length, chunk_days):
    period = Period.ending(end_date, length)
    chunks = period.split(chunk_days)
    assert [day for chunk in chunks for day in chunk.days] == period.days
    assert max(chunk.length for chunk in chunks) <= chunk_days


@given(days)
def test_whole_weeks_run_from_monday_to_sunday(day):
    quarter = Period.quarter_of(day)
    weeks = quarter.whole_weeks()
    assert (weeks.first.weekday(), weeks.last.weekday()) == (0, 6)
    assert quarter.first <= weeks.first < quarter.first + timedelta(7)
    assert day - timedelta(7) < last_sunday(day) <= day
