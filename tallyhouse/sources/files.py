"""File system utilities for any storage that Spark can access: local disk, HDFS and object stores."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class SharedPath:
    """A path on one of the session's Hadoop file systems. Intended for metadata, not table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()
        hadoop_path = self._hadoop.Path(path)
        self._system = hadoop_path.getFileSystem(self._settings)
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def count(self, pattern: str) -> int:
        """Count the entries in this folder that match a glob pattern."""
        return len(
            self._system.listStatus(self._path, self._hadoop.GlobFilter(pattern))
        )

    def any_data_file(self) -> SharedPath | None:
        """Return any non-hidden, non-empty file at this file or folder path, or None if there is none."""
        statuses = self._system.listFiles(self._path, False)
        while statuses.hasNext():
            status = statuses.next()
            if status.getLen() and not status.getPath().getName().startswith(
                ("_", ".")
            ):
                return SharedPath(self._spark, status.getPath().toString())
        return None

    def read_bytes(self, limit: int | None = None) -> bytes:
        with closing(self._system.open(self._path)) as stream:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )

    def create(self, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_file = SharedPath(
            self._spark, f"{self._path.getParent()}/_draft-{uuid.uuid4().hex}"
        )
        with closing(self._system.create(temp_file._path)) as stream:
            stream.write(content)
        temp_file.rename(self)

    def copy_to(self, target: SharedPath) -> None:
        """Copy this file to `target`, overwriting any existing file."""
        if target.exists() and target.is_folder():
            raise IsADirectoryError(str(target))
        # Use the raw file system on local disk so Hadoop does not write a hidden checksum file next to the copy.
        target_fs = (
            target._system.getRawFileSystem()
            if target._system.getScheme() == "file"
            else target._system
        )
        self._hadoop.FileUtil.copy(
            self._system, self._path, target_fs, target._path, False, self._settings
        )

    def rename(self, target: SharedPath) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this folder and mark it for deletion on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._system.deleteOnExit(self._path)


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if `path` contains anything but previous Spark output.

    Spark's overwrite mode deletes everything at the target, so this guards against a mistyped path.
    """
    target = SharedPath(df.sparkSession, path)
    if target.exists() and target.count("{part-*,*=*,_*,.*.crc}") < target.count("*"):
        raise FileExistsError(f"{path} holds files that are not an earlier output")
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")
