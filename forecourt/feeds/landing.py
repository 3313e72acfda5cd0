"""Landing area for raw files, partitioned by UTC arrival date.

File bodies are stored unchanged in a Parquet column alongside their metadata. This compacts a million
small files per day into a few large ones, which can be listed or counted without reading the bodies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, expr, lit, octet_length

from forecourt.functions.dates import is_in_days, utc_day
from forecourt.functions.paths import file_name
from forecourt.operators.incremental import find_new_rows
from forecourt.runtime import spread
from forecourt.schemas import LANDED_FILE_SCHEMA, MANIFEST_SCHEMA, to_ddl
from forecourt.sources.datasets import Dataset
from forecourt.sources.lake import Lake

# Date partition columns and their format patterns.
DATE_PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd"}
DATE_PARTITION_PATH_EXPR = "concat('year=', year, '/month=', month, '/day=', day)"

# Columns that uniquely identify a file delivery.
DELIVERY_KEY = ("file_path", "received_at")

# Target input size per task, which takes a few seconds to clean.
BODY_BYTES_PER_TASK = 32 << 20


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files across all cores. For landed files, total size determines the partition count.

    A scan of landed files can be skewed even with many splits, because a snapshot arrives on a single day.
    """
    if "file_size_bytes" not in files.columns:
        return spread(files)
    cores = files.sparkSession.sparkContext.defaultParallelism
    total_bytes = files.agg(F.sum("file_size_bytes")).first()[0] or 1
    return files.repartition(
        cores * math.ceil(total_bytes / (cores * BODY_BYTES_PER_TASK))
    )


def collect_distinct_days(df: DataFrame, timestamp_col: str) -> list[date]:
    """Return the sorted distinct UTC dates in `timestamp_col`. One row per day is small enough to collect."""
    return sorted(
        row[0] for row in df.select(utc_day(timestamp_col)).distinct().collect()
    )


@dataclass(frozen=True)
class LandingArea:
    """Storage for a feed's raw files and their manifest. `count_records` adds each file's `record_count`."""

    lake: Lake
    feed: str
    source: str
    count_records: Callable[[DataFrame], DataFrame]

    def land(self, files: DataFrame) -> DataFrame:
        """Write files, overwriting their date partitions, and return the landed rows."""
        days = collect_distinct_days(files, "received_at")
        self._write(self._measured(files), days)
        return self.files(days)

    def add(self, files: DataFrame, days: Sequence[date]) -> None:
        """Upsert files delivered on `days` into those date partitions."""
        retained_files = find_new_rows(
            self.files(days), files, DELIVERY_KEY, unique=True
        )
        self._write(self._measured(files).union(retained_files), days)

    def files(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the landed files for `days`, or all landed files if `days` is None."""
        landed = self._raw().read(
            to_ddl(LANDED_FILE_SCHEMA | dict.fromkeys(DATE_PARTITION_FORMATS, "int"))
        )
        if days is not None:
            landed = landed.filter(is_in_days("make_date(year, month, day)", days))
        return landed.select(*LANDED_FILE_SCHEMA)

    def manifest(self) -> DataFrame:
        return self._manifest().read(to_ddl(MANIFEST_SCHEMA))

    def _measured(self, files: DataFrame) -> DataFrame:
        with_stats = self.count_records(files).withColumn(
            "file_size_bytes", octet_length("body").cast("bigint")
        )
        return with_stats.select(*LANDED_FILE_SCHEMA)

    def _write(self, files: DataFrame, days: Sequence[date]) -> None:
        """Write the raw files before the manifest, so the manifest only lists files that have landed."""
        partition_cols = {
            name: date_format(utc_day("received_at"), pattern)
            for name, pattern in DATE_PARTITION_FORMATS.items()
        }
        self._raw().write_partitions(files.withColumns(partition_cols), len(days))
        metadata_cols = {
            "landing_folder": expr(DATE_PARTITION_PATH_EXPR),
            "file_name": file_name("file_path"),
            "source": lit(self.source),
            "ingestion_timestamp_utc": col("received_at"),
        }
        entries = (
            self.files(days).withColumns(partition_cols).withColumns(metadata_cols)
        )
        self._manifest().write_partitions(
            entries.select(*MANIFEST_SCHEMA, *DATE_PARTITION_FORMATS), count=1
        )

    def _raw(self) -> Dataset:
        return self.lake.dataset(
            f"raw/{self.feed}", tuple(DATE_PARTITION_FORMATS), sort_by=("file_path",)
        )

    def _manifest(self) -> Dataset:
        return self.lake.dataset(
            f"audit/{self.feed}_manifest", tuple(DATE_PARTITION_FORMATS)
        )


def get_latest_deliveries(landed: DataFrame) -> DataFrame:
    """Return the latest delivery of each file, dropping versions superseded by a redelivery such as a correction."""
    redelivered = (
        landed.groupBy("file_path")
        .agg(
            F.max("received_at").alias("last_received_at"),
            count("*").alias("deliveries"),
        )
        .filter("deliveries > 1")
    )
    if redelivered.isEmpty():
        return landed
    is_latest = "last_received_at IS NULL OR received_at = last_received_at"
    return (
        landed.join(redelivered, "file_path", "left")
        .filter(is_latest)
        .select(*landed.columns)
    )
