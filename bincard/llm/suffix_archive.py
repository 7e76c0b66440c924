"""Persistent suffix storage for deduplicating a new batch without rereading the texts of earlier ones.

The archive stores fragments in logarithmically many Parquet tables. Each batch becomes a level, and levels in
the same size tier are compacted, which deduplicates their fragments. A passage is therefore stored, and a
fragment rewritten, only O(log n) times. Levels are committed via the journal, so an interrupted run has no effect.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bincard.files import Folder, Journal
from bincard.llm.arrays import Packed
from bincard.llm.documents import map_batches, text_key
from bincard.llm.fragments import Fragments, deduplicate_fragments
from bincard.llm.literals import literal_table
from bincard.scratch import discarding_scratch, materialize

_LEVEL_SCHEMA = "anchor long, mask long, periodic boolean, bytes binary"


class Level(NamedTuple):
    folder: str
    fragments: int


class SuffixArchive:
    """Archive of all ``length``-byte substrings in the batches added so far. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, length: int):
        if length < 1:
            raise ValueError("a repeat needs at least one byte")
        self._data = Folder(spark, path) / "levels"
        self._journal = Journal(Folder(spark, path) / "journal")
        self._version, entry = self._journal.latest()
        if entry.get("length", length) != length:
            raise ValueError(
                f"{path} holds strings of {entry['length']} bytes, not {length}"
            )
        self.length = length
        self.batches: list[str] = entry.get("batches", [])
        self.levels = [Level(*level) for level in entry.get("levels", [])]

    def read(self) -> DataFrame:
        """Return the fragments of all levels as ``(anchor, mask, periodic, bytes)``; empty before the first batch."""
        return self._fragments(self.levels)

    @discarding_scratch()
    def add(self, docs: DataFrame, batch: str) -> None:
        """Archive a batch's original texts. Call this after its cleaned texts have been written.

        Re-adding a ``batch`` name is a no-op. Null texts, texts under ``length`` bytes and duplicate rows use no space.
        """
        if batch in self.batches:
            return
        new_fragments = materialize(_extract_fragments(docs, self.length).distinct())
        levels = list(self.levels)
        to_merge = []
        n_fragments = new_fragments.count()
        while levels and levels[-1].fragments.bit_length() <= n_fragments.bit_length():
            to_merge.append(levels.pop())
            n_fragments += to_merge[-1].fragments
        if n_fragments:
            level = Level(uuid.uuid4().hex, n_fragments)
            level_df = (
                new_fragments.union(self._fragments(to_merge)).distinct()
                if to_merge
                else new_fragments
            )
            level_df.write.parquet((self._data / level.folder).path)
            levels.append(level._replace(fragments=self._fragments([level]).count()))

        version = self._version + 1
        batches = [*self.batches, batch]
        self._journal.add(
            version, {"length": self.length, "batches": batches, "levels": levels}
        )
        self._version, self.batches, self.levels = version, batches, levels

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or uncommitted levels. Safe to delete once no reader or writer is active."""
        stored, (_, entry) = self._data.names(), self._journal.latest()
        referenced = {folder for folder, _ in entry.get("levels", [])}
        return [
            (self._data / folder).path for folder in stored if folder not in referenced
        ]

    def _fragments(self, levels: Sequence[Level]) -> DataFrame:
        spark = self._data.spark
        paths = [(self._data / level.folder).path for level in levels]
        return (
            spark.read.schema(_LEVEL_SCHEMA).parquet(*paths)
            if paths
            else literal_table(spark, [], _LEVEL_SCHEMA)
        )


def _extract_fragments(docs: DataFrame, length: int) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> Sequence:
        texts = Packed.of_bytes(batch["text"])
        unique, _ = deduplicate_fragments(
            Fragments.of(texts, length).to_batch(batch, texts, length)
        )
        return unique.select(["route", "mask", "periodic", "bytes"]).columns

    return map_batches(
        docs.select(col("doc_id").cast("long"), text_key(), "text"),
        process_batch,
        _LEVEL_SCHEMA,
    )
