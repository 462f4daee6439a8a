"""Utilities for any file system supported by Spark.

PySpark has no API for these operations, so all Hadoop ``FileSystem`` calls are isolated here.
"""

import json
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path so it resolves consistently on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    if existing := [path for path in paths if exists(spark, path)]:
        raise FileExistsError(f"Output already exists: {', '.join(existing)}")


def require_paths_exist(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileNotFoundError`` if any input path is missing."""
    if missing := [path for path in paths if not exists(spark, path)]:
        raise FileNotFoundError(f"Input is missing: {', '.join(missing)}")


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(f"{json.dumps(value, ensure_ascii=False, indent=2)}\n".encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    require_paths_exist(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


class ManagedDirectory:
    """A directory created and owned by this run. A run may only delete directories it owns."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        require_paths_absent(spark, path)
        self.path = path
        self._file_system, self._location = _get_fs_and_path(spark, path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)
