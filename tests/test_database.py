"""Test JDBC reads and writes using an embedded database."""

from dataclasses import replace
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id
from bincard.operators.filters import month_to_date
from bincard.plans.parts.balances import part_balances
from bincard.sinks.statements import DIALECTS, Dialect, StatementBuilder
from bincard.sources.jdbc import Database, JdbcSource, jdbc_scan
from bincard.sources.tables import FileSource, SourceError, Tables
from tests.support import (
    DAY,
    assert_results_equal,
    make_movement_row,
    create_test_database,
    make_opening_balance_row,
    get_query_plan,
    collect_sorted_rows,
    write_tables,
)

ISSUES = [
    make_movement_row(
        "ISSUE", "20240305", 1.2345, slip_no=1, posted_at="2024-03-10 02:30:00.000001"
    ),
    make_movement_row(
        "ISSUE", "20240305", 1.2345, slip_no=1, posted_at="2024-03-10 02:30:00.000001"
    ),
    make_movement_row("ISSUE", " 20240320 ", 2, "P  ", slip_no=None, reject_flag=""),
    make_movement_row("ISSUE", "20240320  ", None, "ボルト's", cm=" ", slip_no=10**12),
    make_movement_row("ISSUE", "2024031", 4, None, slip_no=-7),
    make_movement_row("ISSUE", "20240321", 8, slip_no=2),
    make_movement_row("ISSUE", None, 8, slip_no=3),
]


@pytest.fixture
def database(spark):
    database = create_test_database()
    with database.transaction(spark) as transaction:
        transaction.execute(
            """CREATE TABLE issues (slip_no BIGINT, ledger VARCHAR(9), part_no VARCHAR(20), cm VARCHAR(2),
            warehouse VARCHAR(2), move_ymd VARCHAR(12), qty DECIMAL(18, 4), reject_flag VARCHAR(1),
            posted_at TIMESTAMP)"""
        )
        for row in ISSUES:
            row = row | {
                "posted_at": (
                    row["posted_at"]
                    if " " in row["posted_at"]
                    else f"{row['posted_at']} 00:00:00"
                )
            }
            values = {
                column: str(value) for column, value in row.items() if value is not None
            }
            transaction.execute(
                f"INSERT INTO issues ({', '.join(values)}) VALUES ({', '.join('?' * len(values))})",
                *values.values(),
            )
    return database


@pytest.mark.parametrize(
    "relation", [{"table": "issues"}, {"query": "SELECT * FROM issues"}]
)
@pytest.mark.parametrize(
    "division",
    [
        {},
        {"split_on": "slip_no", "splits": 1},
        {"split_on": "slip_no", "splits": 5},
        {"split_on": "posted_at", "splits": 3},
        {"split_on": "qty", "splits": 3},
        {"split_on": "part_no", "splits": ["O'R", "P", "Q"]},
        {"split_on": "part_no", "splits": 5, "balanced_for": "true"},
        {"split_on": "posted_at", "splits": 3, "balanced_for": "qty < 3"},
        {"split_on": "slip_no", "splits": 3, "balanced_for": "false"},
    ],
)
def test_jdbc_read_preserves_rows_for_any_partitioning(
    spark, given, database, relation, division
):
    tables = Tables(
        spark, {"part_movements": JdbcSource(database, **relation, **division)}
    )
    tables.verify("part_movements")
    extract_df = month_to_date(tables["part_movements"], "move_ymd", DAY)
    assert (
        "*Or(LessThan(MOVE_YMD,0),And(GreaterThanOrEqual(MOVE_YMD,20240300~)"
        in get_query_plan(extract_df)
    )
    assert_results_equal(extract_df, given(part_movements=ISSUES[:5])["part_movements"])


def test_reading_missing_table_raises(spark, database):
    tables = Tables(spark, {"part_movements": JdbcSource(database, "no_such_table")})
    with pytest.raises(SourceError, match="cannot be read"):
        tables.verify("part_movements")
    with pytest.raises(Exception, match="NO_SUCH_TABLE"):
        tables["part_movements"].count()


def test_plan_combines_file_and_jdbc_sources(spark, database, tmp_path):
    folder = write_tables(
        tmp_path,
        part_openings=[make_opening_balance_row(100)],
        part_movements=[make_movement_row("RECEIPT", "20240301", 0.469)],
    )
    sources = [
        FileSource(f"{folder}/part_movements.parquet"),
        JdbcSource(database, "issues"),
    ]
    assert collect_sorted_rows(
        part_balances(Tables.in_folder(spark, folder, part_movements=sources), DAY),
        "balance",
    ) == [(96,)]


def test_failed_transaction_rolls_back(spark, database):
    with pytest.raises(RuntimeError), database.transaction(spark) as transaction:
        transaction.execute("DELETE FROM issues")
        raise RuntimeError
    assert jdbc_scan(spark, database, "issues").count() == len(ISSUES)


def test_repr_does_not_expose_credentials():
    # Dummy credentials.
    assert "hunter2" not in repr(
        JdbcSource(
            Database("jdbc:x://host;password=hunter2", {"password": "hunter2"}), "t"
        )
    )


def test_dates_with_trailing_whitespace_filter_identically_for_jdbc_and_files(
    spark, given
):
    days = ["20240301", "20240301\t", "20240301\n", "20240320\t", "20240300"]
    database = create_test_database()
    with database.transaction(spark) as transaction:
        transaction.execute("CREATE TABLE days (move_ymd VARCHAR(12))")
        for day in days:
            transaction.execute("INSERT INTO days VALUES (?)", day)
    file_df = given(
        part_movements=[make_movement_row("ISSUE", day, 1) for day in days]
    )["part_movements"]
    for df in (
        file_df,
        jdbc_scan(spark, database, "days", split_on="move_ymd", balanced_for="true"),
    ):
        assert collect_sorted_rows(month_to_date(df, "move_ymd", DAY), "move_ymd") == [
            (day,) for day in days[:3]
        ]


def test_balanced_partitions_split_matching_rows_evenly_and_scale_with_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr("bincard.sources.jdbc.ROWS_PER_RANGE", 50)
    database = create_test_database()
    spark.range(1000).selectExpr("id * id * id AS n").write.jdbc(database.url, "cubes")
    filtered_df = jdbc_scan(
        spark, database, "cubes", split_on="n", splits=4, balanced_for="n < 27e6"
    ).where("n < 27e6")
    assert (
        collect_sorted_rows(filtered_df.groupBy(spark_partition_id()).count(), "count")
        == [(50,)] * 6
    )


@pytest.mark.parametrize(
    ("url", "copy", "end"),
    [
        (
            "jdbc:oracle:thin:@//db.example.com/stock",
            "CREATE TABLE staged AS SELECT {} FROM supply WHERE 1 = 0",
            "",
        ),
        (
            "jdbc:sqlserver://db.example.com",
            "SELECT {} INTO staged FROM supply WHERE 1 = 0",
            ";",
        ),
    ],
)
def test_builds_oracle_and_sql_server_statements(url, copy, end):
    database = Database(url)
    builder = StatementBuilder(
        DIALECTS.get(database.product, Dialect()), database.quote, "supply", "staged"
    )
    key_columns = {"ITEM": "part_no"}
    update_columns = {"QTY": "inventory"}
    assert builder.create_staging({"part_no": "ITEM"}) == copy.format(
        '"ITEM" AS "part_no", CAST(NULL AS DECIMAL(19)) AS "bincard_row", '
        'CAST(NULL AS VARCHAR(9)) AS "bincard_refusal"'
    )
    assert (
        builder.insert(key_columns)
        == 'INSERT INTO supply ("ITEM") SELECT s."part_no" FROM staged s'
    )
    assert (
        builder.delete_staged_days("D", "d")
        == 'DELETE FROM supply WHERE "D" IN (SELECT DISTINCT "d" FROM staged)'
    )
    assert builder.merge(key_columns, update_columns, key_columns | update_columns) == [
        'MERGE INTO supply t USING staged s ON (t."ITEM" = s."part_no") '
        f'WHEN MATCHED THEN UPDATE SET "QTY" = s."inventory"{end}',
        'INSERT INTO supply ("ITEM", "QTY") SELECT s."part_no", s."inventory" FROM staged s '
        'LEFT JOIN supply t ON t."ITEM" = s."part_no" WHERE t."ITEM" IS NULL',
    ]
