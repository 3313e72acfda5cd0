"""Helpers for running jobs: shared scratch space, lineage truncation and concurrent steps."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from forecourt.session import is_local_mode

T = TypeVar("T")

# A million rows with a few numeric columns produce a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 << 20


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`, which every executor can reach.

    Results are lazy and keep reading from the folder, so the library never removes it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/forecourt-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared scratch space and read them back, so the result survives executor loss."""
    scratch_path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def spread(rows: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition `rows` to the default parallelism if the scan has fewer partitions than that.

    Raw bodies compress so well that one input split can take minutes to parse. Large inputs already have
    enough splits and are not shuffled. For a stream, pass a batch `scan` of its files to check instead.
    """
    scan = rows if scan is None else scan
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if scan.isStreaming or scan.rdd.getNumPartitions() >= parallelism:
        return rows
    return rows.repartition(parallelism)


def broadcast_if_few_rows(rows: DataFrame, max_row_count: int) -> DataFrame:
    """Add a broadcast hint to narrow `rows` if the known upper bound on their count is within the limit."""
    return broadcast(rows) if max_row_count <= MAX_BROADCAST_ROWS else rows


def broadcast_if_size_fits(rows: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a broadcast hint to materialized, variable-width `rows` if their total size is within the limit."""
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(rows) if total_bytes <= MAX_BROADCAST_BYTES else rows


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps in a thread pool, wait for all of them and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
