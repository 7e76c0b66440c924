from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from bincard import catalog
from bincard.sinks.store import Store
from tests import awkward, support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    with mock.patch.object(DataFrameWriter, "__init__", support.recording_writer):
        yield support.create_local_spark_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return support.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return support.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def given(spark, tmp_path_factory):
    """Return a factory that builds source tables from lists of rows. Unspecified tables are empty."""
    return lambda **table_rows: support.create_source_tables(
        spark, tmp_path_factory.mktemp("given"), **table_rows
    )


@pytest.fixture
def report(spark, given):
    """Return a function that runs the named report on the given source rows and collects the sorted result."""
    return lambda name, **table_rows: support.collect_sorted_rows(
        catalog.reports()[name](spark, given(**table_rows))
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
