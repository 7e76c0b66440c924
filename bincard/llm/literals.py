"""Build small lookup DataFrames from literal config values."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Embed ``rows`` as literals in the query plan. Unlike ``createDataFrame``, this starts no Python worker."""
    row_array = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(row_array.cast(ArrayType(StructType.fromDDL(schema))))
    )
