"""Small metadata files on any file system that Spark supports (HDFS, object stores, local disks)."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on the session's Hadoop file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Folder":
        return type(self)(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.isDirectory(self._location)

    def holds(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None."""
        matches = self._system.globStatus(self._entry(pattern))
        return matches[-1].getPath().getName() if matches else None

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, excluding hidden ones."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_json(self, name: str) -> Any:
        stream = self._system.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file, raising ``FileExistsError`` if it already exists.

        Where rename overwrites the target, as in most object stores, two concurrent writers can both succeed.
        """
        temp_path = self._entry(f".{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def _entry(self, name: str):
        return self._location.suffix(f"/{name}")


class Journal:
    """An append-only log of versioned JSON files. The latest entry holds the current state."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def latest(self) -> tuple[int, dict]:
        """Return the version and content of the latest entry, or ``(0, {})`` if the log is empty."""
        name = self._folder.last_name("[0-9]*.json")
        return (
            (int(name.removesuffix(".json")), self._folder.read_json(name))
            if name
            else (0, {})
        )

    def add(self, version: int, entry: dict) -> None:
        """Write the entry as ``version``, failing if another run has already written that version."""
        self._folder.add_json(f"{version:012d}.json", entry)
