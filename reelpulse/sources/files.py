"""File system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from reelpulse.session import setting


class SharedPath:
    """A file or folder on shared storage, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def mounted(self) -> Path | None:
        """Return a local ``Path`` if this path is on a mounted file system, otherwise None."""
        uri = self._files.makeQualified(self._path).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size of this path in bytes, including subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def any_data_file(self) -> str | None:
        """Find one non-empty file that Spark would read for this path or glob, without listing the whole tree."""
        return self._first_data_file(self._files.globStatus(self._path) or [])

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> Callable[[], object]:
        """Atomically create a small text file and return a callback that deletes it.

        An existing file is never overwritten.
        """
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())
        return lambda: self._files.delete(self._path, False)

    def _first_data_file(self, statuses: Iterable) -> str | None:
        for status in statuses:
            if status.isFile() and status.getLen() > 0:
                return status.getPath().toString()
            if status.isDirectory() and (
                file := self._first_data_file(self._visible_entries(status.getPath()))
            ):
                return file
        return None

    def _visible_entries(self, folder: object) -> Iterator:
        listing = self._files.listStatusIterator(folder)
        while listing.hasNext():
            status = listing.next()
            if not status.getPath().getName().startswith(("_", ".")):
                yield status


class ManagedFolder(SharedPath):
    """A uniquely named folder owned by the running application. Only these folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        self.location = f"{parent}/{self.name}"
        super().__init__(spark, self.location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the number of file listing tasks. Spark uses one per folder, which is mostly overhead for a single file."""
    num_tasks = spark.sparkContext.defaultParallelism
    return setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", num_tasks
    )


def pack_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower the file open cost. Spark's 4 MB default limits each task to 32 files, however small they are."""
    return setting(spark, "spark.sql.files.openCostInBytes", "64k")
