"""Inspect directories and read or write small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """Access files under ``root`` by relative path. Never deletes or moves files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._new_path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def modified_at(self, name: str) -> int | None:
        """Return the file's modification time in epoch milliseconds, or None if it does not exist."""
        return (
            self._system.getFileStatus(self._path(name)).getModificationTime()
            if self.exists(name)
            else None
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def write_note(self, name: str, text: str = "") -> None:
        """Write a one-line metadata file. An empty file serves as a marker, since it cannot be partially written."""
        with closing(self._system.create(self._path(name))) as stream:
            stream.write(text.encode())

    def read_note(self, name: str) -> str:
        """Read a one-line metadata file, returning an empty string if it does not exist."""
        if not self.exists(name):
            return ""
        with closing(self._system.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _path(self, name: str):
        return self._new_path(f"{self._root}/{name}")
