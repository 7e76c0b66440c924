"""Schema and key definitions for output tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.types import StructType

from bincard.operators.cleaning import REASON_COLUMN


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema.

    ``keys`` determine what a write replaces: they are either the partition columns or the primary key.
    Rows with a null in a ``required`` column are rejected.
    """

    name: str
    columns: str
    keys: tuple[str, ...]
    required: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select and cast the declared columns in schema order, followed by ``extra_exprs``."""
        cast_exprs = [
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        ]
        return df.selectExpr(*cast_exprs, *extra_exprs)

    def no_rows(self, spark: SparkSession) -> DataFrame:
        return (
            spark.sql(f"SELECT CAST(NULL AS struct<{self.columns}>) AS blank")
            .select("blank.*")
            .limit(0)
        )

    def reject_rules(self, input_schema: StructType) -> dict[str, Column]:
        """Return the rejection conditions for rows with ``input_schema``, keyed by reason."""
        nullable = [column.name for column in input_schema if column.nullable]
        return {
            f"no_{name}": isnull(name) for name in self.required if name in nullable
        }

    def rejects(self) -> TableSpec:
        """Return the spec of the quarantine table, which stores rejected rows with their rejection reason."""
        return TableSpec(
            f"{self.name}_rejected",
            f"{self.columns}, {REASON_COLUMN} string",
            self.keys,
        )
