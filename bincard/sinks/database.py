"""JDBC sink for publishing tables to a relational database.

Spark's JDBC writer can only append, and commits once per task. To overwrite a day or upsert by key,
the executors therefore load a staging table in parallel, and the database then applies those rows
to the target table in a single transaction.

If the database rejects that statement, it is retried on progressively smaller ranges of the staged rows
until the rejected rows are isolated. Those are quarantined and the rest are loaded, still in one
transaction. Only row numbers pass through the driver.
"""

import logging
import math
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    shiftright,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructType

from bincard.operators.cleaning import REASON_COLUMN
from bincard.scratch import discarding_scratch, materialize_with_counts, scratch_path
from bincard.sinks.layout import TableSpec
from bincard.sinks.statements import (
    DIALECTS,
    REFUSAL,
    ROW_NO,
    Dialect,
    StatementBuilder,
)
from bincard.sources.jdbc import (
    Database,
    RowsRejectedError,
    StoredColumn,
    Transaction,
    jdbc_scan,
)

log = logging.getLogger(__name__)

# Maximum attempts to load the staging table when task retries keep writing duplicate rows.
MAX_STAGING_ATTEMPTS = 4
# Number of concurrent write tasks, unless overridden by the database's numPartitions option.
WRITE_CONNECTIONS = 32
# Maximum number of subranges that a rejected row range is split into.
RANGE_SPLITS = 32


class DatabaseTable:
    """A database table, created on first use if it does not exist.

    ``column_mapping`` maps layout columns to their names in an existing table, where they differ. Any
    other columns in that table keep their defaults. ``on_rejected`` receives the rows that the database
    rejects, with a ``reason`` column; without it, any rejection fails the whole write.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        table: str,
        layout: TableSpec,
        column_mapping: Mapping[str, str] | None = None,
        on_rejected: Callable[[DataFrame], None] | None = None,
    ):
        self.layout = layout
        self._set_aside = on_rejected
        self._spark = spark
        self._database = database
        self._dialect = DIALECTS.get(database.product, Dialect())
        self._table = table
        self._renamed = dict(column_mapping or {})
        self._texts = [
            column.name
            for column in layout.schema
            if column.dataType.simpleString() == "string"
        ]

    def read(self) -> DataFrame:
        columns = [
            col(f"`{db_column.name}`").alias(name)
            for name, db_column in self._columns.items()
        ]
        return self.layout.conform(
            jdbc_scan(self._spark, self._database, self._table).select(*columns)
        )

    def reject_rules(self, input_schema: StructType) -> dict[str, Column]:
        """Return the layout's rules plus the target columns' nullability, length and precision checks."""
        rules = self.layout.reject_rules(input_schema)
        columns = {
            name: db_column
            for name, db_column in self._columns.items()
            if name in input_schema.names
        }
        jdbc_schema = jdbc_scan(self._spark, self._database, self._table).schema
        for name, db_column in columns.items():
            if not db_column.nullable:
                rules[f"no_{name}"] = isnull(name)
            if name in self._texts:
                rules[f"long_{name}"] = length(name) > db_column.width
            elif exact_type := _exact_number_type(
                db_column, jdbc_schema[db_column.name].dataType
            ):
                rules[f"unfit_{name}"] = (
                    ~col(name).try_cast(exact_type).eqNullSafe(col(name))
                )
        return rules

    def append(self, df: DataFrame) -> None:
        self._insert(df, lambda *_: None)

    def replace(self, df: DataFrame, clearing: Collection = ()) -> int:
        """Overwrite the days present in ``df``, and clear any days in ``clearing`` that have no new rows."""
        (day_column,) = self.layout.keys

        def delete_existing(transaction: Transaction, sql: StatementBuilder) -> None:
            self._delete(transaction, clearing)
            transaction.execute(
                sql.delete_staged_days(self._columns[day_column].name, day_column)
            )

        return self._insert(df, delete_existing)

    def clear(self, values: Collection) -> None:
        with self._database.transaction(self._spark) as transaction:
            self._delete(transaction, values)

    def upsert(
        self,
        updates_df: DataFrame,
        on_update: Mapping[str, Column],
        on_insert: Mapping[str, Column],
    ) -> None:
        """Upsert ``updates_df`` with the same semantics as :func:`bincard.operators.merge.upsert`."""
        # Map each target column to its staging column, separately for inserts and updates.
        input_columns = {name: name for name in updates_df.columns}
        insert_columns = input_columns | {name: f"new_{name}" for name in on_insert}
        update_columns = {
            name: name for name in input_columns if name not in self.layout.keys
        }
        update_columns |= {name: f"set_{name}" for name in on_update}
        staging_df = updates_df.sortWithinPartitions(*self.layout.keys).withColumns(
            {update_columns[name]: value for name, value in on_update.items()}
            | {insert_columns[name]: value for name, value in on_insert.items()}
        )
        mappings = [
            self._stored({name: name for name in self.layout.keys}),
            *map(self._stored, (update_columns, insert_columns)),
        ]
        with self._staging(*mappings) as sql:
            self._publish(
                staging_df,
                sql,
                lambda *_: None,
                sql.merge(*mappings),
                sql.merge_in_range(*mappings),
            )

    @cached_property
    def _columns(self) -> dict[str, StoredColumn]:
        """Return the database metadata for each layout column, creating the table if needed."""
        db_names = {
            name: self._renamed.get(name, name) for name in self.layout.schema.names
        }
        writer = self._writer(
            self.layout.no_rows(self._spark).toDF(*db_names.values()), self._table
        )
        if self._dialect.text_type and self._texts:
            column_types = ", ".join(
                f"`{db_names[name]}` {self._dialect.text_type}" for name in self._texts
            )
            writer.option("createTableColumnTypes", column_types)
        writer.mode("ignore").save()

        with self._database.transaction(self._spark) as transaction:
            db_columns = {
                column.name.lower(): column
                for column in transaction.columns_of(self._table)
            }
        if missing := [
            name for name in db_names.values() if name.lower() not in db_columns
        ]:
            raise ValueError(f"table {self._table} has no column {', '.join(missing)}")
        return {name: db_columns[db_name.lower()] for name, db_name in db_names.items()}

    def _insert(
        self, df: DataFrame, pre_write: Callable[[Transaction, StatementBuilder], None]
    ) -> int:
        insert_columns = self._stored({name: name for name in self._columns})
        with self._staging(insert_columns) as sql:
            statements = [sql.insert(insert_columns)], [
                sql.insert_in_range(insert_columns)
            ]
            return self._publish(self.layout.conform(df), sql, pre_write, *statements)

    @contextmanager
    def _staging(self, *mappings: Mapping[str, str]) -> Iterator[StatementBuilder]:
        """Create an empty staging table, yield its statement builder, and drop the table on exit."""
        sql = StatementBuilder(
            self._dialect,
            self._database.quote,
            self._table,
            f"bincard_{uuid.uuid4().hex[:20]}",
        )
        self._execute(
            sql.create_staging(
                {
                    staging_name: db_name
                    for mapping in mappings
                    for db_name, staging_name in mapping.items()
                }
            )
        )
        try:
            yield sql
        finally:
            self._execute(f"DROP TABLE {sql.staging}")

    def _publish(
        self,
        df: DataFrame,
        sql: StatementBuilder,
        pre_write: Callable,
        bulk_statements: Sequence[str],
        range_statements: Sequence[str],
    ) -> int:
        """Stage ``df``, apply it to the target table, and return the number of rows written.

        Tries ``bulk_statements`` first. If rows are rejected and a rejection handler is set, falls back
        to ``range_statements``.
        """

        @contextmanager
        def publish_transaction() -> Iterator[Transaction]:
            with self._database.transaction(self._spark) as transaction:
                pre_write(transaction, sql)
                yield transaction
                if transaction.count(sql.staging) != expected_count:
                    raise RuntimeError(
                        f"a stray task sent rows for {self._table}; nothing was published"
                    )

        rejected_path = scratch_path(self._spark, "refused")
        with discarding_scratch():
            df, expected_count = materialize_with_counts(
                df.withColumn(ROW_NO, monotonically_increasing_id()), lit(True)
            )
            self._fill(sql.staging, df, expected_count)
            try:
                with publish_transaction() as transaction:
                    return sum(map(transaction.execute, bulk_statements))
            except RowsRejectedError as error:
                if self._set_aside is None:
                    raise
                log.warning(
                    "%s: looking for the rows behind this refusal: %s",
                    self._table,
                    error,
                )

            self._execute(sql.index_staging())
            # Row numbers are consecutive within a partition, with the partition ID in the high bits.
            row_ranges = (
                df.groupBy(shiftright(ROW_NO, 33))
                .agg(F.min(ROW_NO), F.max(ROW_NO))
                .collect()
            )
            with publish_transaction() as transaction:
                attempts = (
                    (statement, range(first, last + 1))
                    for statement in range_statements
                    for _, first, last in row_ranges
                )
                written_count = sum(
                    self._narrow_down(transaction, sql, *attempt)
                    for attempt in attempts
                )
            flagged_df = df.join(
                jdbc_scan(self._spark, self._database, query=sql.select_refused()),
                ROW_NO,
            )
            rejected_df = flagged_df.withColumn(
                REASON_COLUMN, concat(lit("refused_"), REFUSAL)
            ).drop(ROW_NO, REFUSAL)
            rejected_df.write.parquet(rejected_path)
        self._set_aside(
            self._spark.read.schema(rejected_df.schema).parquet(rejected_path)
        )
        return written_count

    def _narrow_down(
        self,
        transaction: Transaction,
        sql: StatementBuilder,
        statement: str,
        row_range: range,
    ) -> int:
        """Run ``statement`` on a row range, splitting it recursively to isolate and flag rejected rows."""
        try:
            with (
                transaction.savepoint()
                if self._dialect.needs_savepoints
                else nullcontext()
            ):
                return transaction.execute(
                    statement,
                    *(row_range[0], row_range[-1]) * (statement.count("?") // 2),
                )
        except RowsRejectedError as error:
            if len(row_range) == 1:
                transaction.execute(sql.mark_refused(), error.state, row_range[0])
                return 0
        step = RANGE_SPLITS ** int(math.log(len(row_range) - 1, RANGE_SPLITS))
        subranges = (
            row_range[start : start + step] for start in range(0, len(row_range), step)
        )
        return sum(
            self._narrow_down(transaction, sql, statement, subrange)
            for subrange in subranges
        )

    def _fill(self, staging_table: str, df: DataFrame, expected_count: int) -> None:
        """Load a materialized DataFrame into the staging table over a limited number of connections.

        If an executor is lost right after a task commits, the task is retried and writes duplicates.
        The staged row count then differs from ``expected_count``, so the table is emptied and reloaded.
        """
        for _ in range(MAX_STAGING_ATTEMPTS):
            self._writer(df, staging_table).mode("append").save()
            with self._database.transaction(self._spark) as transaction:
                if transaction.count(staging_table) == expected_count:
                    return
                log.warning(
                    "%s: some rows were staged twice, so all are staged again",
                    self._table,
                )
                transaction.execute(f"DELETE FROM {staging_table}")
        raise RuntimeError(
            f"rows for {self._table} keep being staged twice; nothing was published"
        )

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        writer = df.write.format("jdbc").option("numPartitions", WRITE_CONNECTIONS)
        return writer.options(**self._database.properties).options(
            url=self._database.url, dbtable=table
        )

    def _execute(self, statement: str) -> None:
        with self._database.transaction(self._spark) as transaction:
            transaction.execute(statement)

    def _delete(self, transaction: Transaction, days: Collection) -> None:
        column = self._database.quote(self._columns[self.layout.keys[0]].name)
        for day in days:
            transaction.execute(f"DELETE FROM {self._table} WHERE {column} = ?", day)

    def _stored(self, mapping: Mapping[str, str]) -> dict[str, str]:
        """Translate the keys of ``mapping`` from layout column names to database column names."""
        return {
            self._columns[name].name: staging_name
            for name, staging_name in mapping.items()
        }


def _exact_number_type(db_column: StoredColumn, spark_type: DataType) -> str | None:
    """Return the Spark type matching the range and scale of an integer or decimal column.

    Spark's JDBC reader widens some of these types.
    """
    if isinstance(spark_type, IntegralType):
        return "smallint" if 0 < db_column.width <= 5 else spark_type.simpleString()
    if (
        isinstance(spark_type, DecimalType)
        and 0 <= db_column.scale <= db_column.width
        and 0 < db_column.width <= 38
    ):
        return f"decimal({db_column.width}, {db_column.scale})"
    return None
