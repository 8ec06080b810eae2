"""Directory operations on any file system that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wraps the Hadoop file system for ``root``. Intended only for metadata operations and small files."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, resolved against the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the glob pattern."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in matches)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory. The target must not already exist."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(
                f"Cannot move {source} to {target}; another writer may have got there"
            )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def keep_text(self, path: str, text: str) -> str:
        """Create the file if it does not exist and return its contents."""
        if self.exists(path):
            return self.read_text(path)
        self.create_text(path, text)
        return text


class ManagedFolder(FileSystem):
    """A uniquely named directory. These are the only directories that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.path = self.absolute(f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path(self.path), True)
        self._fs.cancelDeleteOnExit(self._path(self.path))

    def remove_on_exit(self) -> None:
        """Create the directory and mark it for deletion when the application exits."""
        self.make_folder(self.path)
        self._fs.deleteOnExit(self._path(self.path))
