"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    # Looking up the fully qualified class name takes one JVM call instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if none match."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return the modification time of a file or directory, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    return fs.getFileStatus(hadoop_path).getModificationTime()


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Rename the files in ``folder`` that have the suffix ``old`` to use the suffix ``new``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        target_path = hadoop_path.suffix(f"/{name.removesuffix(old)}{new}")
        if name.endswith(old) and not fs.rename(status.getPath(), target_path):
            raise OSError(f"Could not rename {name} in {folder}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically; raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


class ManagedDirectory:
    """A uniquely named directory that this class creates. Only these are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)
