"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A path on local disk, HDFS or an object store, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def entries(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def read_file(self, name: str) -> str:
        """Read a small UTF-8 file from this directory."""
        stream = self._files.open(self._hadoop_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def new_file(self, name: str, text: str) -> ManagedPath:
        """Create a small file atomically by writing a hidden temporary file and renaming it."""
        temp_path = self._hadoop_path(self._location, f"_{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        target = ManagedPath(self._spark, f"{self.path}/{name}")
        if self._files.exists(target._location) or not self._files.rename(
            temp_path, target._location
        ):
            raise FileExistsError(f"{target.path} was created by another writer")
        return target

    def new_folder(self, prefix: str) -> ManagedPath:
        """Create an empty subdirectory with a unique name starting with ``prefix``."""
        folder = ManagedPath(self._spark, f"{self.path}/{prefix}-{uuid4().hex}")
        self._files.mkdirs(folder._location)
        return folder


class ManagedPath(StoragePath):
    """A file or directory created by this run. The library never deletes any other path."""

    def remove(self) -> None:
        """Delete the path and its contents immediately."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)

    def remove_on_exit(self) -> None:
        """Mark the path for deletion when the application exits."""
        self._files.deleteOnExit(self._location)
