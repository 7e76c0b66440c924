"""Tests for source schema validation, file formats and scratch storage."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bincard.files import Folder
from bincard.scratch import (
    CHECKPOINT_SETTING,
    discarding_scratch,
    materialize,
    scratch_path,
)
from bincard.sources.tables import FileSource, SourceError, Tables, UnknownSourceError
from tests.support import (
    build_arrow_table,
    assert_results_equal,
    load,
    product,
    collect_sorted_rows,
)


def test_verify_reports_all_schema_and_read_errors(spark, tmp_path):
    pq.write_table(
        pa.table({"INVOICE_NO": ["I"], "order_no": [1], "extra": ["x"]}),
        tmp_path / "delivery_loads.parquet",
    )
    # Simulate a corrupt Parquet file.
    (tmp_path / "transfers.parquet").write_text("not parquet")
    with pytest.raises(SourceError) as exc_info:
        Tables.in_folder(spark, str(tmp_path)).verify(
            "delivery_loads", "models", "transfers"
        )
    errors = str(exc_info.value).splitlines()
    assert errors[:3] == [
        "delivery_loads: column loaded_at is missing",
        "delivery_loads: column extra is not declared",
        "delivery_loads: column order_no is bigint, not string",
    ]
    assert [error.split(": ")[:2] for error in errors[3:]] == [
        ["models", "cannot be read"],
        ["transfers", "cannot be read"],
    ]


def test_unknown_source_name_raises(spark):
    with pytest.raises(UnknownSourceError):
        Tables(spark, {"modles": FileSource("anywhere")})
    with pytest.raises(UnknownSourceError):
        Tables(spark, {}).verify("models")


@pytest.mark.parametrize("kind", ["csv", "json", "orc"])
def test_non_parquet_formats_round_trip(spark, given, tmp_path, kind):
    loads_df = given(
        delivery_loads=[
            load("2024-03-10 02:30:00.125", 'it\'s, "quoted"'),
            load(None, None),
        ]
    )["delivery_loads"]
    loads_df.write.option("header", True).save(str(tmp_path / "loads"), kind)
    tables = Tables(
        spark, {"delivery_loads": FileSource(str(tmp_path / "loads"), kind)}
    )
    tables.verify("delivery_loads")
    assert_results_equal(tables["delivery_loads"], loads_df)


def test_csv_header_mismatch_raises_instead_of_returning_nulls(spark, tmp_path):
    (tmp_path / "loads.csv").write_text(
        "order_no,invoice_no,loaded_at\nO,I,2024-03-01T00:00:00\n"
    )
    tables = Tables(
        spark, {"delivery_loads": FileSource(str(tmp_path / "loads.csv"), "csv")}
    )
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        tables["delivery_loads"].collect()


def test_multiple_sources_are_unioned_without_deduplication(spark, tmp_path):
    for name in "ab":
        pq.write_table(
            build_arrow_table("models", [product(name), product("both")]),
            tmp_path / name,
        )
    tables = Tables(
        spark, {"models": [FileSource(str(tmp_path / name)) for name in "ab"]}
    )
    assert collect_sorted_rows(tables["models"], "model") == [
        ("a",),
        ("b",),
        ("both",),
        ("both",),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in file for file in df.inputFiles())
    assert df.count() == 3


def test_scratch_cleanup_deletes_only_tables_created_in_context(spark):
    outer_df = materialize(spark.range(3))
    with discarding_scratch():
        file, *_ = materialize(spark.range(3)).inputFiles()
    assert not Folder(spark, file.rpartition("/")[0]).exists()
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(cluster_session, "step")
