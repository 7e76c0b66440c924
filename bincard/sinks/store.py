"""Storage locations for a job's tables, and helpers for writing daily data."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bincard.files import Folder, Journal
from bincard.operators.cleaning import add_constant_columns
from bincard.sinks.database import DatabaseTable
from bincard.sinks.keyed import KeyedTable
from bincard.sinks.layout import TableSpec
from bincard.sinks.partitioned import PartitionedTable
from bincard.sources.jdbc import Database

DailyTable = PartitionedTable | DatabaseTable
# Callback for rows rejected by a database. File sinks never reject rows.
RejectHandler = Callable[[DataFrame], None] | None


@dataclass(frozen=True)
class DatabaseTableMapping:
    """Maps a table spec to a database table and its column names."""

    database: Database
    table: str
    renamed: Mapping[str, str] = field(default_factory=dict)


class Store:
    """A root folder with one subfolder per table, except for tables mapped in ``database_tables``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database_tables: Mapping[str, DatabaseTableMapping] | None = None,
    ):
        self.folder = Folder(spark, root)
        self._in_database = dict(database_tables or {})

    def partitioned(
        self, spec: TableSpec, on_reject: RejectHandler = None
    ) -> DailyTable:
        return self._database_table(spec, on_reject) or PartitionedTable(
            self.folder / spec.name, spec
        )

    def keyed(
        self, spec: TableSpec, on_reject: RejectHandler = None
    ) -> KeyedTable | DatabaseTable:
        return self._database_table(spec, on_reject) or KeyedTable(
            self.folder / spec.name, spec
        )

    def journal(self, name: str) -> Journal:
        """Return the journal that tracks a long-running job's progress."""
        return Journal(self.folder / "progress" / name)

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return (self.folder / "checkpoints" / name).path

    def _database_table(
        self, spec: TableSpec, on_reject: RejectHandler
    ) -> DatabaseTable | None:
        spark = self.folder.spark
        mapping = self._in_database.get(spec.name)
        return mapping and DatabaseTable(
            spark, mapping.database, mapping.table, spec, mapping.renamed, on_reject
        )


def target_scan(target: DailyTable | KeyedTable) -> DataFrame:
    """Return all rows of the target, or an empty DataFrame with its schema if it was never written."""
    return target.read()


def append_rows(df: DataFrame, target: DailyTable) -> None:
    """Append ``df`` to the target table."""
    target.append(df)


def replace_day(df: DataFrame, target: DailyTable, day: date | str) -> int:
    """Overwrite ``day`` with ``df`` and return the row count. Empty input clears the day."""
    return target.replace(
        add_constant_columns(df, {target.layout.keys[0]: day}), clearing=[day]
    )


def replace_day_if_rows(df: DataFrame, target: DailyTable) -> int:
    """Overwrite each day present in ``df`` and return the row count. Empty input is a no-op."""
    return target.replace(df)
