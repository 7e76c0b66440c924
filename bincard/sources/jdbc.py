"""JDBC sources. Connection URLs and credentials are always supplied by the caller."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise
from typing import Any

from py4j import protocol
from py4j.java_gateway import JavaMember, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Some databases default to ten rows per round trip, and none of our timestamps has a time zone.
DEFAULT_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}
# Balanced reads scale the partition count with the row count, and estimate boundaries from a sample.
ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 512
SAMPLE_PER_RANGE = 500

# SQLSTATE classes that indicate a connection, authentication, statement or server error rather than bad data.
_OPERATIONAL_SQLSTATE_PREFIXES = (
    "08",
    "25",
    "28",
    "3D",
    "3F",
    "40",
    "42",
    "53",
    "54",
    "55",
    "57",
    "58",
    "6",
    "HY",
    "XJ",
    "XS",
    "XX",
)


class RowsRejectedError(Exception):
    """The database rejected the rows that a statement tried to write."""

    def __init__(self, state: str, message: str):
        super().__init__(message)
        self.state = state


@dataclass(frozen=True)
class StoredColumn:
    name: str
    width: int
    scale: int
    nullable: bool


class Transaction:
    """Executes SQL directly in the database, without moving data through Spark."""

    def __init__(self, connection: JavaObject):
        self._connection = connection
        self._prepared: dict[str, JavaObject] = {}

    def execute(self, sql: str, *parameters: object) -> int:
        """Execute a statement with one parameter per ``?`` and return the number of affected rows."""
        statement = self._bound(sql, parameters)
        try:
            return _call_java_method(statement.executeUpdate)
        except protocol.Py4JJavaError as error:
            state = error.java_exception.getSQLState()
            if not state or state.startswith(_OPERATIONAL_SQLSTATE_PREFIXES):
                raise
            raise RowsRejectedError(state, error.java_exception.getMessage()) from error

    @contextmanager
    def savepoint(self) -> Iterator[None]:
        """Roll back the block's statements if the database rejects any rows."""
        jdbc_savepoint = self._connection.setSavepoint()
        try:
            yield
        except RowsRejectedError:
            self._connection.rollback(jdbc_savepoint)
            raise
        self._connection.releaseSavepoint(jdbc_savepoint)

    def first_column(self, sql: str, *parameters: object) -> list:
        """Return the first column of a query as a list. Intended for small result sets."""
        result = self._bound(sql, parameters).executeQuery()
        return [result.getObject(1) for _ in iter(result.next, False)]

    def count(self, table: str) -> int:
        with closing(self._connection.createStatement()) as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result.next()
            return result.getLong(1)

    def columns_of(self, table: str) -> list[StoredColumn]:
        with closing(self._connection.createStatement()) as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            return [
                StoredColumn(
                    metadata.getColumnName(index),
                    metadata.getPrecision(index),
                    metadata.getScale(index),
                    metadata.isNullable(index) != 0,
                )
                for index in range(1, metadata.getColumnCount() + 1)
            ]

    def _bound(self, sql: str, parameters: Sequence) -> JavaObject:
        if sql not in self._prepared:
            self._prepared[sql] = self._connection.prepareStatement(sql)
        for index, value in enumerate(parameters, start=1):
            self._prepared[sql].setObject(index, value)
        return self._prepared[sql]


def _call_java_method(method: JavaMember) -> Any:
    """Call ``method``, bypassing PySpark's exception conversion, which is far slower than a rejected statement."""
    client = method.gateway_client
    response = client.send_command(
        protocol.CALL_COMMAND_NAME + method.command_header + protocol.END_COMMAND_PART
    )
    return protocol.get_return_value(response, client, method.target_id, method.name)


@dataclass(frozen=True)
class Database:
    """A JDBC URL with ``user``, ``password`` and any other Spark JDBC options."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def product(self) -> str:
        """The database type from the JDBC URL, such as ``oracle`` or ``sqlserver``."""
        return self.url.removeprefix("jdbc:").partition(":")[0]

    @property
    def properties(self) -> dict[str, str]:
        return {**DEFAULT_OPTIONS, **self.options}

    def quote(self, column: str) -> str:
        quote_char = "`" if self.product in ("mysql", "mariadb") else '"'
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        """Open a transaction that commits when the block ends and rolls back on error."""
        connection_props = spark._jvm.java.util.Properties()
        for key, value in self.options.items():
            connection_props.setProperty(key, value)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, connection_props)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def jdbc_scan(
    spark: SparkSession,
    database: Database,
    table: str | None = None,
    query: str | None = None,
    split_on: str | None = None,
    splits: int | Sequence = 8,
    balanced_for: str | None = None,
) -> DataFrame:
    """Read a table or query result. A failed read raises rather than returning an empty DataFrame.

    Filters and projections are pushed down to the database. ``split_on`` range-partitions the read
    by that column, with one connection per partition. ``splits`` is the number of equal-width ranges
    for a numeric, date or timestamp column, or ascending boundaries for string or skewed columns.
    The outer ranges are unbounded and the first includes nulls, so every row is read exactly once.

    ``balanced_for`` is a Spark SQL predicate for the rows of interest, such as ``true``. Those rows
    are spread evenly across partitions for any column type, and the partition count scales with them.
    Balancing costs two passes over the partition column and does not filter the result.
    """
    if (table is None) == (query is None):
        raise ValueError("give either a table or a query")
    relation = table or f"({query}) selected"

    def read_jdbc(dbtable: str, predicates: list[str] | None = None) -> DataFrame:
        return spark.read.jdbc(
            database.url, dbtable, predicates=predicates, properties=database.properties
        )

    unpartitioned_df = read_jdbc(relation)
    if split_on is None:
        return unpartitioned_df
    column = database.quote(
        {name.lower(): name for name in unpartitioned_df.columns}[split_on.lower()]
    )
    if isinstance(splits, int) and balanced_for:
        splits = _quantile_boundaries(
            unpartitioned_df.where(balanced_for).select(split_on).dropna(), splits
        )
        if splits and isinstance(splits[0], str):
            # String boundaries must follow the database's collation, or the ranges would overlap.
            boundary_query = f"SELECT DISTINCT {column} FROM {relation} WHERE {column} IN ({', '.join('?' * len(splits))})"
            with database.transaction(spark) as transaction:
                splits = transaction.first_column(
                    f"{boundary_query} ORDER BY {column}", *splits
                )
    elif isinstance(splits, int):
        bounds = read_jdbc(
            f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {relation}) bounds"
        ).first()
        splits = _uniform_boundaries(*bounds, splits)
    return (
        read_jdbc(relation, _build_range_predicates(column, splits))
        if splits
        else unpartitioned_df
    )


def _quantile_boundaries(values_df: DataFrame, min_partitions: int) -> list:
    row_count = values_df.count()
    num_partitions = max(
        min_partitions, min(math.ceil(row_count / ROWS_PER_RANGE), MAX_RANGES)
    )
    fraction = min(SAMPLE_PER_RANGE * num_partitions / max(row_count, 1), 1.0)
    sample = sorted(value for (value,) in values_df.sample(fraction, seed=0).collect())
    return sorted(
        {
            sample[len(sample) * i // num_partitions]
            for i in range(1, num_partitions)
            if sample
        }
    )


def _uniform_boundaries(low: Any, high: Any, num_partitions: int) -> list:
    if isinstance(low, str):
        raise ValueError("a text column can only be split at given values, or balanced")
    if low == high:
        return []
    return sorted(
        {low + (high - low) // num_partitions * i for i in range(1, num_partitions)}
    )


def _build_range_predicates(column: str, boundaries: Sequence) -> list[str]:
    literals = [_to_sql_literal(boundary) for boundary in boundaries]
    inner_predicates = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(literals)
    ]
    return [
        f"{column} < {literals[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {literals[-1]}",
    ]


def _to_sql_literal(value: Any) -> str:
    """Format a value as a SQL literal. Dates and timestamps use JDBC escape syntax for portability."""
    match value:
        case datetime():
            return f"{{ts '{value}'}}"
        case date():
            return f"{{d '{value}'}}"
        case str():
            return "'" + value.replace("'", "''") + "'"
    return str(value)


@dataclass(frozen=True)
class JdbcSource:
    """A database table or query source. A query can rename and cast columns to match the declared schema."""

    database: Database
    table: str | None = None
    query: str | None = None
    split_on: str | None = None
    splits: int | Sequence = 8
    balanced_for: str | None = None

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read the source without applying a declared schema."""
        partition_args = self.split_on, self.splits, self.balanced_for
        return jdbc_scan(spark, self.database, self.table, self.query, *partition_args)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return self.scan(spark).select(*schema.names)

    def stored_schema(self, spark: SparkSession, schema: StructType) -> StructType:
        return jdbc_scan(spark, self.database, self.table, self.query).schema
