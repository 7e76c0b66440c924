"""Look up source tables by name, regardless of where they are stored.

Plans accept any mapping from table names to DataFrames, so one plan can span files and databases.
The DataFrames contain raw, padded source strings; plans filter first and trim afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cache, reduce
from typing import Protocol

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from bincard.files import Folder
from bincard.sources.schemas import OPTIONAL_SCHEMAS, SCHEMAS, schema_differences

TableMap = Mapping[str, DataFrame]

# Text formats store no types, so they are validated during parsing: a malformed row fails the job.
STRICT_TEXT_OPTIONS = {
    "csv": {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}


class SourceError(Exception):
    """A source cannot be read, or differs from its declared schema."""


class UnknownSourceError(SourceError, KeyError):
    """No source is configured with the given name."""


class Source(Protocol):
    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the source with the columns in ``schema``."""

    def stored_schema(self, spark: SparkSession, schema: StructType) -> StructType:
        """Return the source's actual schema."""


@dataclass(frozen=True)
class FileSource:
    """A file or folder in any format that Spark reads. Its ``extra_columns`` are ignored."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    extra_columns: Sequence[str] = ()

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read the source without applying a declared schema."""
        return spark.read.load(self.path, self.format, **self._options())

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return spark.read.load(self.path, self.format, schema, **self._options())

    def read_stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return spark.readStream.load(self.path, self.format, schema, **self._options())

    def stored_schema(self, spark: SparkSession, schema: StructType) -> StructType:
        if self.format in STRICT_TEXT_OPTIONS:
            return self.read(spark, schema).schema
        reader = (
            spark.read.format(self.format)
            .option("mergeSchema", True)
            .options(**self.options)
        )
        df = reader.load(self.path).drop(*self.extra_columns)
        if schema_differences(schema, df.schema):
            # Partition columns have no stored type; Spark infers one from the folder names.
            file_columns = (
                reader.option("recursiveFileLookup", True).load(self.path).columns
            )
            partition_columns = [
                name
                for name in schema.names
                if name in df.columns and name not in file_columns
            ]
            df = df.withColumns(
                {
                    name: lit(None).cast(schema[name].dataType)
                    for name in partition_columns
                }
            )
        return df.schema

    def _options(self) -> dict[str, str]:
        return {**STRICT_TEXT_OPTIONS.get(self.format, {}), **self.options}


class Tables(Mapping[str, DataFrame]):
    """Resolves table names to sources. A table with multiple sources is read as their union."""

    def __init__(
        self, spark: SparkSession, sources: Mapping[str, Source | Sequence[Source]]
    ):
        undeclared = sorted(set(sources) - set(SCHEMAS | OPTIONAL_SCHEMAS))
        if undeclared:
            raise UnknownSourceError(
                f"no table is declared under the name {', '.join(undeclared)}"
            )
        self.spark = spark
        self._sources = {
            name: list(source) if isinstance(source, Sequence) else [source]
            for name, source in sources.items()
        }

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, **overrides: Source | Sequence[Source]
    ) -> Tables:
        """Map each table to ``<folder>/<name>.parquet``, unless it is listed in ``overrides``."""
        return cls(
            spark,
            {name: FileSource(f"{folder}/{name}.parquet") for name in SCHEMAS}
            | overrides,
        )

    def __getitem__(self, name: str) -> DataFrame:
        dfs = [
            source.read(self.spark, _get_declared_schema(name))
            for source in self._held_in(name)
        ]
        return reduce(DataFrame.unionByName, dfs)

    def __contains__(self, name: object) -> bool:
        return name in self._sources

    def __iter__(self) -> Iterator[str]:
        return iter(self._sources)

    def __len__(self) -> int:
        return len(self._sources)

    def streams(self, *names: str) -> dict[str, DataFrame]:
        """Open the named tables as file streams, validating any existing files."""
        return {name: self._stream(name) for name in names}

    def verify(self, *names: str) -> None:
        """Validate the given tables and raise a single :class:`SourceError` listing any errors."""
        # Each check is a small Spark job over file footers, so run them concurrently.
        with ThreadPoolExecutor() as pool:
            results = pool.map(self._problems, names)
        errors = [
            f"{name}: {error}"
            for name, table_errors in zip(names, results)
            for error in table_errors
        ]
        if errors:
            raise SourceError("\n".join(errors))

    def _held_in(self, name: str) -> list[Source]:
        if name not in self._sources:
            raise UnknownSourceError(f"no source is set up for table {name}")
        return self._sources[name]

    def _stream(self, name: str) -> DataFrame:
        sources = self._held_in(name)
        input_folders = [
            Folder(self.spark, source.path)
            for source in sources
            if isinstance(source, FileSource)
        ]
        if len(input_folders) < len(sources) or not all(
            folder.exists() for folder in input_folders
        ):
            raise SourceError(
                f"{name}: only a folder that files arrive in can be read as a stream"
            )
        if all(folder.last_name("[^._]*") for folder in input_folders):
            self.verify(name)
        dfs = [
            source.read_stream(self.spark, _get_declared_schema(name))
            for source in sources
        ]
        return reduce(DataFrame.unionByName, dfs)

    def _problems(self, name: str) -> list[str]:
        errors = []
        for source in self._held_in(name):
            declared_schema = _get_declared_schema(name)
            try:
                errors += schema_differences(
                    declared_schema, source.stored_schema(self.spark, declared_schema)
                )
            except (PySparkException, Py4JError) as error:
                errors.append(
                    f"cannot be read: {' '.join(str(error).splitlines()[:2])}"
                )
        return errors


def open_tables(spark: SparkSession, source: str | Tables) -> Tables:
    """Return ``source`` if it is already a table mapping; otherwise open the tables in that folder."""
    return source if isinstance(source, Mapping) else Tables.in_folder(spark, source)


@cache
def _get_declared_schema(name: str) -> StructType:
    return StructType.fromDDL((SCHEMAS | OPTIONAL_SCHEMAS)[name])
