"""SQL statements for loading rows from a staging table into a target table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

# Staging table metadata columns: the row number, and the SQLSTATE if the row was rejected.
ROW_NO, REFUSAL = "bincard_row", "bincard_refusal"


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL syntax and behavior. The defaults match Oracle."""

    empty_copy: str = "CREATE TABLE {new} AS SELECT {columns} FROM {old} WHERE 1 = 0"
    merge_end: str = ""
    # The widest comparable string type, for databases where Spark would use CLOB, which cannot be compared.
    text_type: str | None = None
    # Whether a failed statement aborts the whole transaction unless it is rolled back to a savepoint.
    needs_savepoints: bool = False


DIALECTS = {
    "sqlserver": Dialect(
        "SELECT {columns} INTO {new} FROM {old} WHERE 1 = 0", merge_end=";"
    ),
    "postgresql": Dialect(needs_savepoints=True),
    "derby": Dialect(
        "CREATE TABLE {new} AS SELECT {columns} FROM {old} WITH NO DATA",
        text_type="VARCHAR(32672)",
    ),
}


@dataclass(frozen=True)
class StatementBuilder:
    """Builds SQL to load ``staging`` into ``table``. Column mappings go from target to staging names.

    In ``*_in_range`` statements, bind the first and last row numbers to each pair of ``?`` placeholders.
    """

    dialect: Dialect
    quote: Callable[[str], str]
    table: str
    staging: str

    def create_staging(self, staging_to_target: Mapping[str, str]) -> str:
        """Build the staging table DDL. Each column takes the type of the target column it maps to."""
        columns = [
            f"{self.quote(target_col)} AS {self.quote(staging_col)}"
            for staging_col, target_col in staging_to_target.items()
        ]
        columns += [f"CAST(NULL AS DECIMAL(19)) AS {self.quote(ROW_NO)}"]
        columns += [f"CAST(NULL AS VARCHAR(9)) AS {self.quote(REFUSAL)}"]
        return self.dialect.empty_copy.format(
            new=self.staging, columns=", ".join(columns), old=self.table
        )

    def index_staging(self) -> str:
        return f"CREATE UNIQUE INDEX {self.staging}_i ON {self.staging} ({self.quote(ROW_NO)})"

    def delete_staged_days(self, target_col: str, staging_col: str) -> str:
        days_query = f"SELECT DISTINCT {self.quote(staging_col)} FROM {self.staging}"
        return (
            f"DELETE FROM {self.table} WHERE {self.quote(target_col)} IN ({days_query})"
        )

    def insert(self, insert_columns: Mapping[str, str]) -> str:
        names = ", ".join(map(self.quote, insert_columns))
        values = ", ".join(
            f"s.{self.quote(staging_col)}" for staging_col in insert_columns.values()
        )
        return (
            f"INSERT INTO {self.table} ({names}) SELECT {values} FROM {self.staging} s"
        )

    def merge(
        self,
        keys: Mapping[str, str],
        update_columns: Mapping[str, str],
        insert_columns: Mapping[str, str],
    ) -> list[str]:
        """Build an upsert with a separate INSERT, since Derby's ``MERGE`` checks only the last row it inserts."""
        join_condition = " AND ".join(self._pairs("t.", keys))
        assignments = ", ".join(self._pairs("", update_columns))
        is_new = f"t.{self.quote(next(iter(keys)))} IS NULL"
        return [
            f"MERGE INTO {self.table} t USING {self.staging} s ON ({join_condition}) "
            f"WHEN MATCHED THEN UPDATE SET {assignments}{self.dialect.merge_end}",
            f"{self.insert(insert_columns)} LEFT JOIN {self.table} t ON {join_condition} WHERE {is_new}",
        ]

    def insert_in_range(self, insert_columns: Mapping[str, str]) -> str:
        return f"{self.insert(insert_columns)} WHERE s.{self._range}"

    def merge_in_range(
        self,
        keys: Mapping[str, str],
        update_columns: Mapping[str, str],
        insert_columns: Mapping[str, str],
    ) -> list[str]:
        """Build an UPDATE and an INSERT, since not every database can ``MERGE`` from a subset of a table."""
        join_condition = " AND ".join(self._pairs(f"{self.table}.", keys))
        from_clause = f"FROM {self.staging} s WHERE s.{self._range}"
        assignments = ", ".join(
            f"{self.quote(target_col)} = (SELECT s.{self.quote(staging_col)} {from_clause} AND {join_condition})"
            for target_col, staging_col in update_columns.items()
        )
        # Bounds on the first key let the database use the table's index.
        target_col, staging_col = map(self.quote, next(iter(keys.items())))
        key_bounds = f"{target_col} >= (SELECT MIN(s.{staging_col}) {from_clause}) AND {target_col} <= (SELECT MAX(s.{staging_col}) {from_clause})"
        return [
            f"UPDATE {self.table} SET {assignments} WHERE {key_bounds} AND EXISTS (SELECT 1 {from_clause} AND {join_condition})",
            f"{self.insert_in_range(insert_columns)} AND NOT EXISTS (SELECT 1 FROM {self.table} WHERE {join_condition})",
        ]

    def mark_refused(self) -> str:
        return f"UPDATE {self.staging} SET {self.quote(REFUSAL)} = ? WHERE {self.quote(ROW_NO)} = ?"

    def select_refused(self) -> str:
        row_number_col = self.quote(ROW_NO)
        sqlstate_col = self.quote(REFUSAL)
        return f"SELECT {row_number_col}, {sqlstate_col} FROM {self.staging} WHERE {sqlstate_col} IS NOT NULL"

    @property
    def _range(self) -> str:
        return f"{self.quote(ROW_NO)} BETWEEN ? AND ?"

    def _pairs(self, prefix: str, columns: Mapping[str, str]) -> Sequence[str]:
        return [
            f"{prefix}{self.quote(target_col)} = s.{self.quote(staging_col)}"
            for target_col, staging_col in columns.items()
        ]
