"""Directory operations using the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List the names of the immediate child files and directories, sorted."""
        if not self._file_system.exists(self._path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def entry_count(self) -> int:
        """Count the immediate child files and directories. Unlike `names`, this makes no per-entry JVM calls."""
        return (
            len(self._file_system.listStatus(self._path))
            if self._file_system.exists(self._path)
            else 0
        )

    def holds(self, name: str) -> bool:
        """Return whether a child file or directory with this name exists."""
        return self._file_system.exists(self._to_path(self._path, name))

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so readers can never observe a partial write."""
        self._file_system.create(self._to_path(self._path, name), False).close()

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._file_system.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        """Count files recursively, excluding the top-level `_SUCCESS` marker."""
        return self._file_system.getContentSummary(
            self._path
        ).getFileCount() - self.holds("_SUCCESS")

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._path).getModificationTime()

    def create_temporary(self) -> None:
        """Create the directory, which must not already exist, and delete it when the application exits."""
        self._create_new()
        self._file_system.deleteOnExit(self._path)

    @contextmanager
    def created_briefly(self) -> Iterator[None]:
        """Create the directory, which must not already exist, and delete it when the context exits."""
        self._create_new()
        try:
            yield
        finally:
            self._file_system.delete(self._path, True)

    def _create_new(self) -> None:
        if self._file_system.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._file_system.mkdirs(self._path)
