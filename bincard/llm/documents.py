"""Process documents in size-bounded Arrow batches and join the results back to them."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, ifnull, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bincard.llm.arrays import slice_by_size

# Target amount of text per batch. A single longer text is processed whole.
BATCH_BYTES = 1 << 20
MAX_BROADCAST_KEYS = 500_000

_KNOWN_COLUMNS = ("doc_id", "text", "n_chars")


def text_key() -> Column:
    """Return a hash that distinguishes texts sharing a ``doc_id``. Unlike a row number, it is stable across task retries."""
    return xxhash64(col("doc_id").cast("long"), ifnull("text", lit(""))).alias(
        "text_key"
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds about ``limit`` bytes or list elements in each."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        yield from (
            batch[part]
            for part in slice_by_size(
                length_func(batch[column]).fill_null(0).to_numpy(), limit
            )
        )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    column: str = "text",
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-bounded batches of ``df``. It must return one array per column of ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column, limit):
            yield pa.RecordBatch.from_arrays(list(func(batch)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def with_isolated_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with passthrough columns temporarily renamed to avoid collisions with internal columns."""
    names = [
        name if name in _KNOWN_COLUMNS else f"_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join ``findings`` to the documents on ``doc_id`` (null-safe) and ``text_key``."""
    renamed = findings.withColumnsRenamed(
        {"doc_id": "found_id", "text_key": "found_key"}
    )
    join_condition = col("doc_id").eqNullSafe(col("found_id")) & (
        col("text_key") == col("found_key")
    )
    return (
        docs.withColumn("text_key", text_key())
        .join(renamed, join_condition, how)
        .drop("found_id", "found_key")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has few rows, to avoid shuffling the large side of a join. Assumes narrow rows."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_KEYS else df
