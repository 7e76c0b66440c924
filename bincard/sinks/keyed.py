"""A Parquet table with one row per key that supports updates during concurrent reads.

Parquet has no MERGE, and a job cannot overwrite a folder it is reading. Each write therefore goes
to a new folder, then commits a journal entry listing the table's current folders. Readers see the
previous version until that commit; an interrupted run leaves only an orphaned folder.

Rows are hash-bucketed by their first key column. A batch reads only the buckets containing its
keys, and only buckets that have accumulated many changes are compacted.
"""

import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from bincard.files import Folder, Journal
from bincard.functions.quantities import null_to_zero
from bincard.operators.joins import skew_join, disable_broadcast_if_large
from bincard.operators.merge import upsert
from bincard.sinks.buckets import (
    BUCKET_COLUMN,
    MIN_BUCKETS,
    bucket_id,
    count_rows_per_bucket,
    choose_num_buckets,
    write_buckets,
)
from bincard.sinks.layout import TableSpec

# A write stores only changed rows. To keep reads cheap, it also compacts any bucket that has reached
# this many folders, or whose delta rows outnumber the rows in its base folder.
MAX_FOLDERS = 16
# Prefilter existing rows with a semi-join before a merge if they outnumber incoming rows by this factor.
PREFILTER_RATIO = 4


class _BucketSegment(NamedTuple):
    """The output of a single write for a single bucket."""

    path: str
    bucket: int
    rows: int


class KeyedTable:
    """A table snapshot that starts at the latest version and advances with each of its own writes.

    Only one writer is supported at a time. A write fails if another run has committed since the snapshot.
    """

    def __init__(
        self,
        folder: Folder,
        spec: TableSpec,
        max_folders: int = MAX_FOLDERS,
        min_buckets: int = MIN_BUCKETS,
    ):
        self.layout = spec
        self._data = folder / "data"
        self._journal = Journal(folder / "journal")
        self._max_folders = max_folders
        self._min_buckets = min_buckets
        self.version, entry = self._journal.latest()
        self._buckets: int = entry.get("buckets", 1)
        self._pieces = _parse_segments(entry)
        self.progress: dict = entry.get("progress", {})

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return all rows, or only those whose leading key columns match a row in ``matching``.

        A table that was never written is empty. ``matching`` prunes buckets and is applied before
        deduplicating to the latest row per key, so looking up a few keys shuffles little data.
        """
        return (
            self._rows(self._pieces)
            if matching is None
            else self._around(matching, exactly=True)
        )

    def reject_rules(self, input_schema: StructType) -> dict[str, Column]:
        return self.layout.reject_rules(input_schema)

    def put(
        self, df: DataFrame, remove_if: str = "false", progress: dict | None = None
    ) -> int:
        """Insert or replace each row by key, or delete the key where the SQL condition ``remove_if`` is true.

        ``progress`` is committed atomically with the rows, so a job can later check whether its
        input was processed. With neither rows nor progress, the table is unchanged.
        Returns the number of rows written.
        """
        version = self.version + 1
        write_id = uuid.uuid4().hex
        changes = self.layout.conform(
            df, f"{version}L AS _version", f"({remove_if}) IS TRUE AS _removed"
        )
        num_buckets = max(
            self._buckets,
            choose_num_buckets(
                sum(seg.rows for seg in self._pieces), self._min_buckets
            ),
        )
        buckets_to_compact = (
            self._crowded_buckets()
            if num_buckets == self._buckets
            else range(self._buckets)
        )
        if segments_to_compact := [
            seg for seg in self._pieces if seg.bucket in buckets_to_compact
        ]:
            is_obsolete_tombstone = col("_removed") & bucket_id(
                self.layout.keys[0], self._buckets
            ).isin(*buckets_to_compact)
            changes = self._newest(
                self._changes(segments_to_compact).unionByName(changes)
            ).where(~is_obsolete_tombstone)

        row_counts = write_buckets(
            changes, self.layout.keys[0], num_buckets, (self._data / write_id).path
        )
        segments = [seg for seg in self._pieces if seg.bucket not in buckets_to_compact]
        segments += [
            _BucketSegment(f"{write_id}/{BUCKET_COLUMN}={bucket}", bucket, count)
            for bucket, count in row_counts.items()
        ]
        if segments != self._pieces or progress is not None:
            progress = self.progress if progress is None else progress
            self._journal.add(
                version,
                {"buckets": num_buckets, "pieces": segments, "progress": progress},
            )
            self.version, self._buckets, self._pieces, self.progress = (
                version,
                num_buckets,
                segments,
                progress,
            )
        return sum(row_counts.values())

    def upsert(
        self,
        updates: DataFrame,
        on_update: Mapping[str, Column],
        on_insert: Mapping[str, Column],
    ) -> None:
        """Merge ``updates`` into the table using :func:`bincard.operators.merge.upsert`."""
        existing_df = self._around(updates)
        self.put(
            upsert(
                existing_df,
                updates,
                self.layout.keys,
                on_update,
                on_insert,
                changed_only=True,
            )
        )

    def accumulate(
        self, increments: DataFrame, sum_columns: Collection[str], progress: dict
    ) -> None:
        """Upsert one row per key, adding the key's existing values to its ``sum_columns``.

        Unlike the other writes, this one is not idempotent, so it always records ``progress``.
        """
        keys = list(self.layout.keys)
        existing_df = self._around(increments).select(
            *keys, struct(*sum_columns).alias("_stored")
        )
        totals = {
            name: col(name) + null_to_zero(f"_stored.{name}") for name in sum_columns
        }
        self.put(
            existing_df.join(increments, keys, "right").withColumns(totals),
            progress=progress,
        )

    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, progress: dict | None = None
    ) -> None:
        """Replace the existing rows in ``old_df``, whose keys must be non-null, with ``new_df``."""
        keys = list(self.layout.keys)
        joined_df = new_df.withColumn("_new", lit(True)).join(
            old_df.select(*keys), keys, "full"
        )
        self.put(joined_df, remove_if="_new IS NULL", progress=progress)

    def _around(self, lookup_df: DataFrame, exactly: bool = False) -> DataFrame:
        """Return rows matching ``lookup_df``; unless ``exactly``, skip filtering when it is not worth the cost.

        A large ``lookup_df`` disables broadcasting, both for the semi-join and for joins with the result.
        """
        key_field = self.layout.schema[self.layout.keys[0]]
        keys_df = lookup_df.select(col(key_field.name).cast(key_field.dataType))
        bucket_counts = (
            count_rows_per_bucket(keys_df, key_field.name, self._buckets)
            if self._pieces
            else {}
        )
        segments = [seg for seg in self._pieces if seg.bucket in bucket_counts]
        lookup_count = sum(bucket_counts.values())
        should_prefilter = PREFILTER_RATIO * lookup_count < sum(
            seg.rows for seg in segments
        )
        matching = (
            disable_broadcast_if_large(lookup_df, lookup_count)
            if exactly or should_prefilter
            else None
        )
        return disable_broadcast_if_large(self._rows(segments, matching), lookup_count)

    def _rows(
        self, segments: list[_BucketSegment], matching: DataFrame | None = None
    ) -> DataFrame:
        if not segments:
            return self.layout.no_rows(self._data.spark)
        changes = self._changes(segments)
        if matching is not None:
            join_keys = [name for name in self.layout.keys if name in matching.columns]
            changes = skew_join(changes, matching, join_keys, "left_semi")
        has_deltas = len({seg.bucket for seg in segments}) < len(segments)
        latest_df = self._newest(changes) if has_deltas else changes
        return latest_df.where("NOT _removed").select(*self.layout.schema.names)

    def _changes(self, segments: list[_BucketSegment]) -> DataFrame:
        reader = self._data.spark.read.schema(
            f"{self.layout.columns}, _version bigint, _removed boolean"
        )
        return reader.parquet(*(f"{self._data.path}/{seg.path}" for seg in segments))

    def _newest(self, changes: DataFrame) -> DataFrame:
        with_max_version = changes.withColumn(
            "_newest", F.max("_version").over(Window.partitionBy(*self.layout.keys))
        )
        return with_max_version.where("_version = _newest").drop("_newest")

    def _crowded_buckets(self) -> set[int]:
        segment_sizes = defaultdict(list)
        for seg in self._pieces:
            segment_sizes[seg.bucket].append(seg.rows)
        return {
            bucket
            for bucket, sizes in segment_sizes.items()
            if len(sizes) >= self._max_folders or sum(sizes[1:]) > sizes[0]
        }


def unused_folders(table_folder: Folder) -> list[str]:
    """Return a keyed table's unreferenced paths. They are safe to delete once no reader or writer is active."""
    data_folder = table_folder / "data"
    # List before reading the journal, so a concurrent commit is either not listed or seen as referenced.
    paths_by_write = {
        write_id: [f"{write_id}/{child}" for child in (data_folder / write_id).names()]
        for write_id in data_folder.names()
    }
    _, entry = Journal(table_folder / "journal").latest()
    used, unused = {seg.path for seg in _parse_segments(entry)}, []
    for write_id, paths in paths_by_write.items():
        if entry and write_id not in used:
            unused += (
                [path for path in paths if path not in used]
                if used.intersection(paths)
                else [write_id]
            )
    return [f"{data_folder.path}/{path}" for path in unused]


def _parse_segments(entry: dict) -> list[_BucketSegment]:
    """Return the segments in write order. An entry that lists whole ``folders`` describes a single-bucket table."""
    folder_segments = [
        (name, 0, count) for name, count in entry.get("folders", {}).items()
    ]
    return [_BucketSegment(*seg) for seg in entry.get("pieces", folder_segments)]
