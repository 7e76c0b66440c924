"""SparkSession setup with the recommended configuration for the jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# These defaults do not affect results. Values set through spark-submit take precedence.
SQL_SETTINGS = {
    # Adaptive query execution splits skewed join partitions and chooses broadcasts from runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming queries keep a total per part or delivery, so store that state on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def open_session(
    app_name: str = "bincard", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, passing ``settings`` to Spark unchanged."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    conf: SparkConf = spark.sparkContext.getConf()
    for key, value in SQL_SETTINGS.items():
        if not conf.contains(key):
            spark.conf.set(key, value)
    return spark
