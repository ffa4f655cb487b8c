"""Small-file I/O and directory listings on any file system accessible to the Spark session."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the path with its scheme and authority, as Spark's file sources report it."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def read(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(f"{path}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def move_data_files(self, source: str, target: str) -> list[str]:
        """Move Spark part files from `source` to `target` and return their names. Existing target files are kept."""
        names = [name for name in self.names(source) if name.startswith("part-")]
        self._system.mkdirs(self._path(target))
        for name in names:
            if not self._system.rename(
                self._path(f"{source}/{name}"), self._path(f"{target}/{name}")
            ):
                raise OSError(f"could not move {name} from {source} to {target}")
        return names

    def remove(self, path: str) -> None:
        """Delete a file or directory recursively. Only use this on paths the caller created during this run."""
        self._system.delete(self._path(path), True)


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
