"""File system operations that Spark's readers and writers do not provide.

These use the session's Hadoop FileSystem API, so they access the same storage with the same
credentials as Spark. Only small version metadata files are read or written here, never table data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        """The parent directory."""
        return Location(
            self.spark, self._system.makeQualified(self._path).getParent().toString()
        )

    def children(self) -> list[Location]:
        """List this directory's files and subdirectories, non-recursively."""
        return [
            self / entry.getPath().getName()
            for entry in self._system.listStatus(self._path)
        ]

    def new_child(self, prefix: str) -> Location:
        """Return a unique child path that will not collide with other writers."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file; raise if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory; raise if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)


class TemporaryFolder(Location):
    """A new temporary directory, deleted by ``remove`` or on application exit.

    These are the only paths the library can delete, which protects existing data.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, parent.new_child(prefix).path)
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
