"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path on any Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str = "") -> JavaObject:
        return self._new_path(f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._at()).toString()

    def exists(self, name: str = "") -> bool:
        """Check whether a file or folder with this name exists."""
        return self._files.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        """Check whether `name` is a regular file."""
        return self._files.isFile(self._at(name))

    def size_in_bytes(self, name: str = "") -> int:
        """Return the size of a file, or the total size of all files under a folder."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern, which may span several levels."""
        file_statuses = self._files.globStatus(self._at(pattern))
        if not file_statuses:
            return []
        # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_statuses
        )
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\n")
        )

    def make_folder(self, name: str) -> None:
        """Create an empty folder and its parents."""
        self._files.mkdirs(self._at(name))

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write to a temporary file and rename it, so readers never see a partial write."""
        temp_name = f".{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        if not (
            self._files.rename(self._at(temp_name), self._at(name)) or self.exists(name)
        ):
            raise OSError(f"Could not create {self.path}/{name}")

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
