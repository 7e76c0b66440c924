"""Shared helpers for starting streaming queries and processing micro-batches."""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from bincard.files import Folder
from bincard.sinks.keyed import KeyedTable
from bincard.sinks.store import Store

log = logging.getLogger(__name__)

# Number of salt buckets used to spread one key's duplicates across tasks.
DEDUP_SALT_BUCKETS = 64


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    store: Store,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each batch's new or changed rows to ``write_batch``, which must be idempotent.

    With a trigger ``interval``, such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """

    def write_and_log(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        write_batch(batch_df, batch_id)
        log.info(
            "%s: batch %d stored in %.1f s",
            name,
            batch_id,
            time.monotonic() - start_time,
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", store.checkpoint(name)
    )
    return writer.trigger(**trigger).foreachBatch(write_and_log).start()


def has_stream_started(store: Store, name: str) -> bool:
    """Return whether the named stream has ever planned a batch."""
    return bool(Folder(store.folder.spark, f"{store.checkpoint(name)}/offsets").names())


def is_new_batch(batch_id: int, table: KeyedTable) -> bool:
    """Return whether this batch is not yet committed. The table must record ``batch`` with each write."""
    return batch_id > table.progress.get("batch", -1)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache and materialize a batch for the duration of the block.

    A stateful batch must be fully evaluated for its state to be committed, and a join may skip an
    input. Caching also provides size statistics that Spark uses to choose later join strategies.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def deduplicate_keys(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the batch where it first appears.

    A streaming ``distinct`` has no map-side aggregation, so a salted pass runs first to limit skew.
    """
    salted_df = stream_df.select(
        *keys, (spark_partition_id() % DEDUP_SALT_BUCKETS).alias("_slice")
    )
    return salted_df.distinct().drop("_slice").distinct()
