"""Hash-bucketed storage for looking up a few keys without a full table scan."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from bincard.operators.joins import disable_broadcast_if_large
from bincard.scratch import scratch_path

BUCKET_COLUMN = "key_bucket"
MIN_BUCKETS, MAX_BUCKETS = 8, 1 << 16
ROWS_PER_BUCKET = 2_000_000


def choose_num_buckets(rows: int, min_buckets: int = MIN_BUCKETS) -> int:
    """Choose a power-of-two bucket count, so a growing table rarely needs rebucketing."""
    return max(
        min_buckets, min(1 << (rows // ROWS_PER_BUCKET).bit_length(), MAX_BUCKETS)
    )


def count_rows_per_bucket(rows: DataFrame, key: str, buckets: int) -> dict[int, int]:
    """Return the row count of each non-empty bucket."""
    return dict(rows.groupBy(bucket_id(key, buckets)).count().collect())


def write_buckets(rows: DataFrame, key: str, buckets: int, path: str) -> dict[int, int]:
    """Write ``rows`` to a new directory partitioned by bucket, and return each non-empty bucket's row count."""
    bucketed_df = rows.withColumn(BUCKET_COLUMN, bucket_id(key, buckets)).hint(
        "rebalance", BUCKET_COLUMN
    )
    observation = Observation()
    # The sketch is large enough to track every bucket, so its counts are exact.
    sizes = expr(f"approx_top_k({BUCKET_COLUMN}, {buckets}, {2 * buckets}) AS sizes")
    bucketed_df.observe(observation, sizes).write.partitionBy(BUCKET_COLUMN).parquet(
        path
    )
    return dict(observation.get["sizes"])


class BucketedCopy:
    """A bucketed scratch copy of a lookup table that a stream reads in every micro-batch.

    The source is scanned once and counted during the write. The copy is rebucketed if it needs more buckets.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._none, self._key = rows.limit(0), key
        self._write(rows, MIN_BUCKETS)
        if (
            required_buckets := choose_num_buckets(sum(self._sizes.values()))
        ) > self._buckets:
            self._write(self._read(self._sizes), required_buckets)

    def near(self, batch: DataFrame) -> DataFrame:
        """Read only the buckets that the batch's keys hash to, forcing a shuffle join for a large batch."""
        bucket_counts = count_rows_per_bucket(batch, self._key, self._buckets)
        return disable_broadcast_if_large(
            self._read(bucket_counts), sum(bucket_counts.values())
        )

    def _write(self, rows: DataFrame, buckets: int) -> None:
        self._buckets, self._path = buckets, scratch_path(rows.sparkSession, "buckets")
        self._sizes = write_buckets(rows, self._key, buckets, self._path)

    def _read(self, buckets: Iterable[int]) -> DataFrame:
        paths = [
            f"{self._path}/{BUCKET_COLUMN}={bucket}"
            for bucket in buckets
            if bucket in self._sizes
        ]
        return (
            self._none.sparkSession.read.schema(self._none.schema).parquet(*paths)
            if paths
            else self._none
        )


def bucket_id(key: str, buckets: int) -> Column:
    return pmod(xxhash64(key), lit(buckets)).cast("int")
