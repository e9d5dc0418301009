"""Read and write small metadata files on any file system Spark can write to."""

from __future__ import annotations

from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession


def folder_name(prefix: str, value: str) -> str:
    """Build a directory name, URL-encoding ``value`` to escape separators and glob characters."""
    return f"{prefix}-{quote(value, safe='')}"


class Folder:
    """A directory on HDFS, an object store or a mounted disk, accessed via Hadoop's FileSystem."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, for clients that do not know the default file system."""
        return self._fs.makeQualified(self._entry("")).toUri().toString().rstrip("/")

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry exists. With no name, check the directory itself."""
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._entry(""))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a file atomically, without overwriting an existing one."""
        temp_path = self._entry(f".{uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._entry(name))
        self._fs.deleteOnExit(self._entry(name))
        return f"{self.path}/{name}"

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
