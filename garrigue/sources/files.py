"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in the directory matching a glob, or None."""
        matches = self._files.globStatus(self._new_path(self._path, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file in the directory, failing if it already exists."""
        temp_path = self._new_path(self._path, f"_{uuid.uuid4().hex}.draft")
        target_path = self._new_path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"Another run has just written {target_path.toString()}."
            )


class ScratchFolder(HadoopPath):
    """A temporary directory with a unique random name. No other kind of path is ever deleted."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, f"{parent_dir}/scratch-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


class VersionedDocument:
    """A small JSON document, such as a model or a report, stored as one numbered file per version.

    Each save writes the next version, and the highest version is current. Optimistic concurrency
    control prevents lost updates: saving after a load fails if another run has saved in between.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopPath(spark, path)
        self._seen: int | None = None

    def load(self) -> Any | None:
        """Load the latest version, or return None if the document has never been saved."""
        self._seen = self._last_number()
        return (
            json.loads(self._folder.read_text(f"{self._seen:010d}.json"))
            if self._seen
            else None
        )

    def save(self, value: Any) -> None:
        version = 1 + (self._last_number() if self._seen is None else self._seen)
        self._folder.create_text(f"{version:010d}.json", json.dumps(value, default=str))
        self._seen = version

    def _last_number(self) -> int:
        return int((self._folder.last_name("[0-9]*.json") or "0").removesuffix(".json"))
