"""Small-file I/O on any file system configured for Spark (HDFS, object stores, local)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._root).toUri().toString()

    def names(self, pattern: str) -> list[str]:
        """List the names in this directory that match a glob pattern, in alphabetical order."""
        matches = self._files.globStatus(self._hadoop_path(self._root, pattern))
        return [match.getPath().getName() for match in matches or ()]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name that matches a glob pattern, without fetching the others from the JVM."""
        matches = self._files.globStatus(self._hadoop_path(self._root, pattern))
        return matches[-1].getPath().getName() if matches else None

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._root, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_path = self._hadoop_path(self._root, f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._hadoop_path(self._root, name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def create_temporary(self) -> None:
        """Create this directory and delete it when the application exits. It must not already exist."""
        if self._files.exists(self._root):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)
