"""Stock balances, snapshots, audits and forecasts from inventory ledgers, on Apache Spark."""

from bincard.periods import Period
from bincard.run import Run
from bincard.sources.tables import Tables

__all__ = ["Period", "Run", "Tables"]
