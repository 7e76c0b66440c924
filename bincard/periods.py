"""Calendar periods and the date and month string formats used by the ledgers."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta


def ymd(day: date) -> str:
    """Format a date as ``yyyyMMdd``."""
    return day.isoformat().replace("-", "")


def ym(day: date) -> str:
    """Format a date as ``yyyyMM``."""
    return ymd(day)[:6]


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a period cannot end on {self.last}, before its start on {self.first}"
            )

    @classmethod
    def month_of(cls, day: date) -> Period:
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    @classmethod
    def month_to_date(cls, day: date) -> Period:
        return cls(day.replace(day=1), day)

    @classmethod
    def quarter_of(cls, day: date) -> Period:
        first = date(day.year, day.month - (day.month - 1) % 3, 1)
        return cls(first, cls.month_of(first.replace(month=first.month + 2)).last)

    @classmethod
    def ending(cls, last: date, days: int) -> Period:
        return cls(last - timedelta(days - 1), last)

    @classmethod
    def through(cls, last: date) -> Period:
        """Return the period covering all dates up to and including ``last``."""
        return cls(date.min, last)

    @property
    def stop(self) -> date:
        """The exclusive end date: the first day after the period."""
        return self.last + timedelta(1)

    @property
    def length(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def days(self) -> list[date]:
        return [self.first + timedelta(offset) for offset in range(self.length)]

    @property
    def month_starts(self) -> list[date]:
        """The first day of each month that overlaps the period."""
        return sorted({day.replace(day=1) for day in self.days})

    def from_month_start(self) -> Period:
        """Extend the period to the start of its first month, covering all movements that affect its balances."""
        return Period(self.first.replace(day=1), self.last)

    def whole_months(self) -> Period:
        """Expand the period to full calendar months."""
        return Period(self.first.replace(day=1), Period.month_of(self.last).last)

    def months_after(self) -> Period:
        """Expand the period to full calendar months and shift it forward by one month."""
        return Period(
            Period.month_of(self.first).stop, Period.month_of(self.last).stop
        ).whole_months()

    def whole_weeks(self) -> Period:
        """Trim the period to complete Monday-to-Sunday weeks."""
        return Period(
            self.first + timedelta(-self.first.weekday() % 7), last_sunday(self.last)
        )

    def split(self, days: int) -> list[Period]:
        """Split the period into consecutive periods of at most ``days`` days."""
        return [
            Period(first, min(first + timedelta(days - 1), self.last))
            for first in self.days[::days]
        ]


def last_sunday(day: date) -> date:
    """Return the latest Sunday on or before ``day``."""
    return day - timedelta(day.isoweekday() % 7)
