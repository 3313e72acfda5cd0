"""Readers that load directories of raw files into the feeds' delivery schemas.

Spark's built-in file scan skips empty files and names starting with `_` or `.`, which could hide a failed
upload. Instead, executors list and read the files through Arrow file systems: a mounted directory, S3,
GCS, Azure or HDFS. The task functions are closures, so executors do not need this library installed.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    least,
    lit,
    make_valid_utf8,
    shiftright,
    substring_index,
    timestamp_seconds,
    unix_date,
    unix_micros,
    xxhash64,
)

from forecourt.functions.dates import SECONDS_PER_DAY, to_iso_date
from forecourt.functions.paths import file_name, extract_partition_value
from forecourt.operators.frames import union_all
from forecourt.runtime import materialize

# After listing this many entries, a task defers its unvisited subdirectories to other tasks.
ENTRIES_PER_TASK = 20_000
BYTES_PER_TASK = 64 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 64 << 10

# Filters a listing of deliveries down to the files to read, before their bodies are loaded.
FileSelector = Callable[[DataFrame], DataFrame]


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to its file system and the path within that file system."""
    if "://" in folder or folder.startswith("file:"):
        filesystem, root = fs.FileSystem.from_uri(folder)
        return filesystem, root.rstrip("/")
    return fs.LocalFileSystem(), os.path.abspath(folder)


def list_files(
    spark: SparkSession, folder: str, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """List files recursively, with their `file_path` relative to `folder`, modification time and `size`."""
    filesystem, root = resolve_filesystem(folder)
    if filesystem.get_file_info(root).type != fs.FileType.Directory:
        raise FileNotFoundError(f"there is no folder {folder}")
    schema = pa.schema({"path": pa.string(), "nanos": pa.int64(), "size": pa.int64()})

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queue, inputs_remaining, entry_count = (
                deque(batch["path"].to_pylist()),
                len(batch),
                0,
            )
            while queue and (inputs_remaining > 0 or entry_count < entries_per_task):
                entries = filesystem.get_file_info(fs.FileSelector(queue.popleft()))
                queue += [
                    entry.path
                    for entry in entries
                    if entry.type == fs.FileType.Directory
                ]
                files = [
                    {"path": e.path, "nanos": e.mtime_ns, "size": e.size}
                    for e in entries
                    if e.is_file
                ]
                inputs_remaining = inputs_remaining - 1
                entry_count = entry_count + len(entries)
                yield pa.RecordBatch.from_pylist(files, schema)
            yield pa.RecordBatch.from_pylist([{"path": path} for path in queue], schema)

    listings = []
    pending_dirs = spark.range(1, numPartitions=1).select(lit(root).alias("path"))
    while not pending_dirs.isEmpty():
        listings.append(
            materialize(
                pending_dirs.mapInArrow(walk, "path string, nanos long, size long"),
                "listing",
            )
        )
        pending_dirs = (
            listings[-1]
            .filter("size IS NULL")
            .repartition(spark.sparkContext.defaultParallelism)
        )
    return (
        union_all(listings)
        .filter("size IS NOT NULL")
        .selectExpr(
            f"substring(path, {len(root) + 2}) AS file_path",
            "timestamp_micros(nanos DIV 1000) AS received_at",
            "size",
        )
    )


def read_files(
    spark: SparkSession, folder: str, wanted: FileSelector | None = None
) -> DataFrame:
    """Read each file, regardless of name or size, into a row of `file_path`, `received_at` and text `body`.

    Files excluded by the `wanted` filter, such as those already ingested, are not opened.
    """
    return _read_file_contents(list_files(spark, folder), folder, wanted).select(
        "file_path", "received_at", "body"
    )


def read_series_files(
    spark: SparkSession, folder: str, wanted: FileSelector | None = None
) -> DataFrame:
    """Read saved `series_id=<id>/<YYYY-MM-DD>.json` payloads as series service responses.

    `fetched_at` is the file's modification time, clamped to the start or end of the day in the
    file name if it falls outside that day.
    """
    file_date = to_iso_date(substring_index(file_name("file_path"), ".", 1))
    day_start = unix_date(file_date).cast("bigint") * SECONDS_PER_DAY
    lower_clamped_mtime = greatest("received_at", timestamp_seconds(day_start))
    response_cols = {
        # Increases with the modification time, so a corrected file supersedes its earlier version.
        "fetch_id": shiftright(xxhash64("file_path"), 1) + unix_micros("received_at"),
        "series_id": extract_partition_value("file_path", "series_id"),
        "fetched_at": least(
            lower_clamped_mtime, timestamp_seconds(day_start + SECONDS_PER_DAY - 1)
        ),
        "http_status": lit(200),
    }
    payloads = (
        list_files(spark, folder)
        .withColumns(response_cols)
        .filter("file_path LIKE '%.json' AND series_id != ''")
    )
    return _read_file_contents(payloads, folder, wanted).select(*response_cols, "body")


def _read_file_contents(
    files: DataFrame, folder: str, wanted: FileSelector | None
) -> DataFrame:
    filesystem, root = resolve_filesystem(folder)

    def read_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for path in (path for batch in batches for path in batch.to_pylist()):
            with filesystem.open_input_file(f"{root}/{path}") as file:
                yield pa.array([file.read()], pa.binary())

    files = materialize(wanted(files), "listing") if wanted else files
    cost_bytes = files.agg(F.sum(col("size") + OPEN_COST_BYTES)).first()[0] or 0
    num_partitions = max(
        cost_bytes // BYTES_PER_TASK, files.sparkSession.sparkContext.defaultParallelism
    )
    body = make_valid_utf8(arrow_udf(read_bytes, "binary")("file_path").cast("string"))
    return files.repartition(num_partitions, "file_path").withColumn("body", body)
