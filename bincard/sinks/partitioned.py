"""A plain partitioned Parquet folder, which any Spark job can read without this library."""

import secrets
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import collect_set, count
from pyspark.sql.types import StructType

from bincard.files import Folder
from bincard.sinks.layout import TableSpec


class PartitionedTable:
    """A table partitioned by the keys in its spec, typically by day."""

    def __init__(self, folder: Folder, spec: TableSpec):
        self.folder = folder
        self.layout = spec

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table was never written."""
        if not self.folder.exists():
            return self.layout.no_rows(self.folder.spark)
        return self._files().select(*self.layout.schema.names)

    def reject_rules(self, input_schema: StructType) -> dict[str, Column]:
        return self.layout.reject_rules(input_schema)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table.

        By default, appends to a folder share a staging directory, so the next append would also
        commit files left by a killed run. A random attempt ID gives each append its own directory.
        """
        writer = self._writer(self.layout.conform(df)).mode("append")
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).save(self.folder.path)

    def replace(
        self, df: DataFrame, clearing: Collection = (), **subpartition: str
    ) -> int:
        """Overwrite the partitions present in ``df``, and truncate those in ``clearing`` that receive no rows.

        Spark stages the new files and swaps them in only when all are written, so a failed run
        preserves the old rows and reruns are idempotent. Returns the number of rows written.
        """
        observation = Observation()
        partitions = (
            collect_set(self.layout.keys[0]).cast("array<string>").alias("partitions")
        )
        df = self.layout.conform(df).observe(
            observation, partitions, count("*").alias("rows")
        )
        self._writer(df).save(
            self.folder.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )
        self.clear(
            set(map(str, clearing)) - set(observation.get["partitions"]), **subpartition
        )
        return observation.get["rows"]

    def clear(self, partition_values: Collection, **subpartition: str) -> None:
        """Truncate the partitions whose first partition key is in ``partition_values``.

        ``subpartition`` restricts this to one value of each additional partition key.
        """
        key = self.layout.keys[0]
        spark = self.folder.spark
        partition_spec = ", ".join(f"{name} = :{name}" for name in (key, *subpartition))
        # Spark percent-escapes characters such as ":" and "/" in the names of partition folders.
        existing_partitions = (
            set(map(unquote, self.folder.names())) if partition_values else set()
        )
        for value in map(str, partition_values):
            if f"{key}={value}" in existing_partitions:
                spark.sql(
                    f"INSERT OVERWRITE {{table}} PARTITION ({partition_spec}) SELECT * FROM {{nothing}}",
                    args={key: value, **subpartition},
                    table=self._files(partitionOverwriteMode="static"),
                    nothing=self.layout.no_rows(spark).drop(key, *subpartition),
                )

    def _files(self, **options: str) -> DataFrame:
        return self.folder.spark.read.load(
            self.folder.path, "parquet", self.layout.schema, **options
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet").partitionBy(*self.layout.keys)
