"""File and folder utilities for any file system that Spark can read."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files in a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing one."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.writeBytes(text)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to this folder completed. An interrupted write leaves no ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the immediate subfolders that have a ``_SUCCESS`` marker."""
    file_system, pattern = resolve_hadoop_path(spark, f"{parent}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or ()
    )


def parse_numeric_suffixes(prefix: str, names: list[str]) -> list[int]:
    """Return the number ``n`` from each name matching ``<prefix><n>``, in ascending order."""
    return sorted(
        int(match[1])
        for name in names
        if (match := re.fullmatch(rf"{prefix}(\d+)", name))
    )


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths, once fully qualified, are equal or one contains the other."""
    resolved_paths = (resolve_hadoop_path(spark, path) for path in (first, second))
    outer, inner = sorted(
        file_system.makeQualified(path).toString().rstrip("/") + "/"
        for file_system, path in resolved_paths
    )
    return inner.startswith(outer)
