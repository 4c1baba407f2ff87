"""File system operations that Spark's readers and writers do not provide."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class OwnedPath:
    """A file or directory created by this run. These are the only paths the library can delete."""

    def __init__(self, path: str, fs: JavaObject, hadoop_path: JavaObject):
        self.path = path
        self.name = path.rpartition("/")[2]
        self._system = fs
        self._handle = hadoop_path

    def remove(self) -> None:
        self._system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._system.mkdirs(self._handle)
        self._system.deleteOnExit(self._handle)


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``: HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, directory: str) -> int:
        """Return the total size of a directory in bytes."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> OwnedPath:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)
        return OwnedPath(path, self._system, self._path(path))

    def new_folder(self, parent: str, prefix: str) -> OwnedPath:
        """Generate a unique directory path under ``parent`` without creating it."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex[:16]}"
        return OwnedPath(path, self._system, self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file. Raises ``FileExistsError`` if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")
