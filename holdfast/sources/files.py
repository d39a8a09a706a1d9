"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def subfolders_holding(spark: SparkSession, directory: str, entry: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories that contain `entry`."""
    file_system, glob_path = resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/*/{entry}"
    )
    matches = file_system.globStatus(glob_path) or []
    return sorted(match.getPath().getParent().getName() for match in matches)


def list_entries(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in `directory` that match `pattern`; empty if it does not exist."""
    file_system, glob_path = resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return sorted(
        entry.getPath().getName() for entry in file_system.globStatus(glob_path) or []
    )


def read_first_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read up to `max_bytes` bytes from the start of a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(max_bytes))


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    return read_first_bytes(spark, path, 2**31 - 1).decode()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))
