"""Spark session setup and the configuration that the jobs require."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied to every session passed to a job.
JOB_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A JSON object with duplicate keys is still well-formed; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

MIN_LISTING_TASKS = 8

# Applied only to sessions that the library creates. These do not affect results.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Without this, a small batch spanning many output partitions is written by only one or two tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("forecourt")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**JOB_SETTINGS, **SESSION_SETTINGS, **(settings or {})}
    ).getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    for name, value in JOB_SETTINGS.items():
        spark.conf.set(name, value)
    # By default, partition discovery starts one task per directory, which costs more than the listing itself.
    listing_parallelism = max(spark.sparkContext.defaultParallelism, MIN_LISTING_TASKS)
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", listing_parallelism
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share one JVM's memory and disk."""
    return spark.sparkContext.master.split("[")[0] == "local"
