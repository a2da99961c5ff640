"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a percent-encoded URI as returned by ``DataFrame.inputFiles``."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, getattr(spark._jvm, "java.net.URI")(uri)
    )
    return file_system.getFileStatus(hadoop_path).getLen()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names. A file lists its own name; a missing path returns an empty list."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file or non-empty directory, ignoring the marker and hidden files Spark skips."""
    return any(not name.startswith(("_", ".")) for name in list_directory(spark, path))


def _resolve_hadoop_path(
    spark: SparkSession, path: str | JavaObject
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
