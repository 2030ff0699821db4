"""File system helpers that use the Hadoop FileSystem API to support any path Spark can read."""

import re

from pyspark.sql import SparkSession

BYTES_PER_MB = 1_048_576


def join_path(directory: str, *names: str) -> str:
    """Join path components onto a directory."""
    return "/".join([str(directory).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join_path(table_path, "_SUCCESS"))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the directory is missing."""
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths under a directory that match a glob, tolerating concurrent changes."""
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
    file_system, hadoop_path = _get_fs_and_path(spark, join_path(escaped_dir, pattern))
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so non-Spark readers resolve the same location."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
