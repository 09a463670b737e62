"""Directory operations and atomic writes on any Hadoop file system."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A path that Spark can write to. No method deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._handle.getName()

    @property
    def parent(self) -> "Folder":
        """The parent directory."""
        return Folder(
            self.spark, self._files.makeQualified(self._handle).getParent().toString()
        )

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, which resolves identically on every node."""
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    @property
    def depth(self) -> int:
        """The number of components in the absolute path."""
        return self._files.makeQualified(self._handle).depth()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._handle)

    def names(self) -> list[str]:
        """List the names of direct children, or an empty list if the directory does not exist."""
        statuses = self._files.listStatus(self._handle) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def touch(self) -> None:
        """Create an empty file at this path."""
        self._files.createNewFile(self._handle)

    def move_to(self, target: "Folder") -> None:
        """Atomically rename the directory to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(
                f"Could not create {target.path}; is another job writing there?"
            )

    def publish(self, name: str, write_fn: Callable[["Folder"], None]) -> "Folder":
        """Create the subdirectory ``name`` using ``write_fn``, unless it already exists.

        Data is written to a hidden staging directory and renamed on completion, so an interrupted
        job never exposes partial output to readers or reruns. As with Spark's streaming
        checkpoints, the file system must support atomic renames.
        """
        target = self / name
        if not target.exists():
            staging_dir = self / f"_pending-{name}-{uuid.uuid4().hex}"
            write_fn(staging_dir)
            staging_dir.move_to(target)
        return target
