"""Test helpers for creating Spark sessions, building small tables and comparing results."""

import math
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bincard.files import Journal
from bincard.run import STANDARD_RUN
from bincard.session import open_session
from bincard.sources.jdbc import Database
from bincard.sources.schemas import SCHEMAS
from bincard.sources.tables import Tables

DAY, AT = STANDARD_RUN.day, STANDARD_RUN.at
COMPANY = STANDARD_RUN.company
SITES = STANDARD_RUN.sites

QUANTITY = pa.decimal128(18, 4)
TRANSFER_LINE = pa.struct(
    [("model", pa.string()), ("pallet_type", pa.string()), ("qty", QUANTITY)]
)
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "decimal(18,4)": QUANTITY,
    "timestamp_ntz": pa.timestamp("us"),
}


def create_local_spark_session(work_dir: Path, **settings: str) -> SparkSession:
    spark = open_session(
        "bincard-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            # Use a zone with a DST transition in March to verify that results don't depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **settings,
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(work_dir / "derby.log")
    )
    return spark


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def build_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build a source table. Missing columns are null; quantities accept numbers and timestamps accept ISO strings."""
    flat_ddl, nested_column, _ = SCHEMAS[table_name].partition("transfer_lines")
    ddl_tokens = [token.rstrip(",") for token in flat_ddl.split()]
    fields = [
        (column, ARROW_TYPES[type_name])
        for column, type_name in zip(ddl_tokens[::2], ddl_tokens[1::2])
    ]
    schema = pa.schema(
        fields + [(nested_column, pa.list_(TRANSFER_LINE))] * bool(nested_column)
    )
    unknown_columns = {column for row in rows for column in row} - set(schema.names)
    assert not unknown_columns, f"{table_name} has no column {unknown_columns}"
    return pa.Table.from_pylist([_cast_row(row) for row in rows], schema)


def _cast_row(row: dict | None) -> dict | None:
    def convert(column: str, value):
        if column.endswith(("qty", "ratio", "cost", "price")):
            return Decimal(str(value))
        if column.endswith("_at") and isinstance(value, str):
            return datetime.fromisoformat(value)
        return [_cast_row(line) for line in value] if isinstance(value, list) else value

    return row and {
        column: None if value is None else convert(column, value)
        for column, value in row.items()
    }


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, rows.pop(name, [])), data_dir / f"{name}.parquet"
        )
    assert not rows, f"no such tables: {list(rows)}"
    return str(data_dir)


def create_source_tables(
    spark: SparkSession, data_dir: Path, **rows: list[dict]
) -> Tables:
    return Tables.in_folder(spark, write_tables(data_dir, **rows))


def make_opening_balance_row(
    qty, part_no="P", cm="A", book="TOTAL", ym="202403", **overrides
) -> dict:
    return {
        "ym": ym,
        "book": book,
        "part_no": part_no,
        "cm": cm,
        "opening_qty": qty,
        **overrides,
    }


def make_movement_row(
    ledger: str,
    move_ymd: str | None,
    qty,
    part_no="P",
    cm="A",
    posted_at="2024-03-01",
    **overrides,
) -> dict:
    return {
        "ledger": ledger,
        "move_ymd": move_ymd,
        "qty": qty,
        "part_no": part_no,
        "cm": cm,
        "posted_at": posted_at,
        **overrides,
    }


def share(vendor_code: str, ratio, **overrides) -> dict:
    period = {"start_ymd": "20240101", "end_ymd": "99999999"}
    return {
        "part_no": "P",
        "division": "D",
        "vendor_code": vendor_code,
        "ratio": ratio,
        **period,
        **overrides,
    }


def product(model: str | None, **overrides) -> dict:
    return {
        "model_code": "C",
        "model": model,
        "model_type": "F01X",
        "status": "ACTIVE",
        **overrides,
    }


def make_pallet_movement_row(direction: str, moved_at: str, qty, **overrides) -> dict:
    defaults = {"company": COMPANY, "model": "M1", "pallet_no": "1"}
    return {
        "direction": direction,
        "moved_at": moved_at,
        "qty": qty,
        **defaults,
        **overrides,
    }


def load(loaded_at: str | None, invoice_no: str | None = "I1") -> dict:
    return {"invoice_no": invoice_no, "order_no": "O", "loaded_at": loaded_at}


def make_pick_row(qty, invoice_no: str = "I1") -> dict:
    return {
        "invoice_no": invoice_no,
        "order_no": "O",
        "book": "DETAIL",
        "model": "M1",
        "picked_qty": qty,
    }


def item(qty, invoice_no: str = "I1", **overrides) -> dict:
    return {
        "invoice_no": invoice_no,
        "order_no": "O",
        "book": "ITEM",
        "model": "M1",
        "qty": qty,
        **overrides,
    }


def header(delivery_at: str | None, invoice_no: str = "I1", **overrides) -> dict:
    return {
        "invoice_no": invoice_no,
        "order_no": "O",
        "company": COMPANY,
        "delivery_at": delivery_at,
        **overrides,
    }


def booked(opening_qty, **overrides) -> dict:
    return {
        "company": COMPANY,
        "ym": "202403",
        "site": "HQ",
        "model": "M1",
        "opening_qty": opening_qty,
        **overrides,
    }


def create_dataframe(
    spark: SparkSession, schema_ddl: str, rows: list[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def read_trimmed_rows(data_dir: str, table_name: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return [
        {
            column: value.strip(" ") if isinstance(value, str) else value
            for column, value in row.items()
        }
        for row in rows
    ]


def parse_booking_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text) if re.fullmatch("[0-9]{8}", text or "") else None
        )
    except ValueError:
        return None


def create_test_database() -> Database:
    """Create an empty in-memory Derby database."""
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopped_before_commit(after: int = 0) -> Iterator[None]:
    """Allow ``after`` journal entries to be written, then raise ``Stopped`` before the next one."""
    original_add, call_counter = Journal.add, count()

    def add_or_raise(journal: Journal, number: int, entry: dict) -> None:
        if next(call_counter) >= after:
            raise Stopped
        original_add(journal, number, entry)

    with mock.patch.object(Journal, "add", add_or_raise):
        yield


def create_partially_failing_df(spark: SparkSession) -> DataFrame:
    """Return a ``(code, qty)`` DataFrame in which only the last partition fails when evaluated."""
    qty_expr = "int(if(id < 99, id, raise_error('stopped'))) AS qty"
    return spark.range(100, numPartitions=16).selectExpr("string(id) AS code", qty_expr)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_query_plan(rows: DataFrame) -> str:
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


_written_plans: ContextVar[list[str]] = ContextVar("written_plans")
_original_writer_init = DataFrameWriter.__init__


def recording_writer(writer: DataFrameWriter, rows: DataFrame) -> None:
    """Wrap ``DataFrameWriter.__init__`` during tests to capture query plans for ``recorded_plans``."""
    if (plans := _written_plans.get(None)) is not None:
        plans.append(get_query_plan(rows.select("*")))
    _original_writer_init(writer, rows)


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the query plan of every DataFrame this thread writes within the block, including scratch tables."""
    plans: list[str] = []
    reset_token = _written_plans.set(plans)
    try:
        yield plans
    finally:
        _written_plans.reset(reset_token)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the result as sorted tuples, optionally selecting only the given columns."""
    if isinstance(result, DataFrame):
        rows = [
            tuple(row)
            for row in (result.select(*columns) if columns else result).collect()
        ]
    else:
        rows = list(
            zip(
                *(
                    column.to_pylist()
                    for column in (
                        result.select(columns) if columns else result
                    ).columns
                )
            )
        )
    return sort_rows(rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def nulls_first(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=nulls_first)


def assert_results_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, including duplicates, ignoring row order and floating-point rounding."""
    assert actual.columns == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    mismatch = next(
        (
            pair
            for pair in zip(actual_rows, expected_rows)
            if not all(map(_values_equal, *pair))
        ),
        None,
    )
    assert mismatch is None, f"got {mismatch[0]}, expected {mismatch[1]}"
    assert len(actual_rows) == len(expected_rows)


def _values_equal(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-7)
    return ours == theirs and type(ours) is type(theirs)
