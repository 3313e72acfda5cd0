"""Directory listing helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Write option that makes Spark create a `_SUCCESS` file. Some clusters disable it by default.
SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_paths(spark: SparkSession, folder: str, pattern: str = "") -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{escape_glob(folder)}/{pattern}")
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in statuses or ())


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(list_paths(spark, path))


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Create a `_SUCCESS` marker in a directory populated by multiple writes."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker).close()
