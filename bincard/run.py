"""Parameters shared by every report and job in a run."""

from dataclasses import dataclass
from datetime import date, datetime

from bincard.periods import Period


@dataclass(frozen=True)
class Run:
    """The reporting date, the audit timestamp for written rows, and the company and sites in scope.

    Plans never read the system clock, so every run is reproducible.
    """

    day: date
    at: datetime
    company: str = "MAIN"
    home: str = "HQ"
    sites: tuple[str, ...] = ("HQ", "DC")

    @property
    def quarter(self) -> Period:
        return Period.quarter_of(self.day)


# Default run parameters for reports. The SQL definitions assume these values.
STANDARD_RUN = Run(day=date(2024, 3, 20), at=datetime(2024, 3, 20, 6))
