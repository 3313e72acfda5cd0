"""Plain Parquet datasets with optional partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.functions.dates import is_in_days
from forecourt.sources.folders import (
    SUCCESS_MARKER_SETTING,
    escape_glob,
    list_paths,
    path_exists,
)

# Up to this many partitions, skip the shuffle and let every task write a file to each partition.
FEW_PARTITIONS = 4


@dataclass(frozen=True)
class Dataset:
    """A Parquet dataset with Hive-style `column=value` partitions, each file sorted by `sort_by`."""

    spark: SparkSession
    folder: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def exists(self) -> bool:
        return path_exists(self.spark, self.folder)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the dataset, including partition columns. An empty or missing dataset returns no rows."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if not self.exists():
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .parquet(escape_glob(self.folder))
            .select(*schema.names)
        )

    def write(self, df: DataFrame) -> None:
        """Overwrite the entire dataset with `df`."""
        self._write(df, "static")

    def write_partitions(self, df: DataFrame, count: int | None = None) -> None:
        """Overwrite only the partitions present in `df`.

        `count` is the number of output partitions that a single input file spans, if known.
        """
        # A new dataset has nothing to preserve, and static overwrite avoids moving partitions into place one by one.
        self._write(
            df,
            "dynamic" if self.exists() else "static",
            gather=count is None or count > FEW_PARTITIONS,
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire dataset with `df` and read it back."""
        self.write(df)
        return self.read(df.schema)

    def replace_days(
        self,
        df: DataFrame,
        column: str,
        days: Sequence[date],
        split_by_day: bool = False,
    ) -> DataFrame:
        """Replace all data for `days` in the partition `column` with `df`, and read those days back.

        Set `split_by_day` to skip the shuffle when `df` is read directly from files that each hold one day.
        """
        days_glob = f"{{{','.join(map(str, days))}}}"
        pattern = (
            "".join(
                f"{name}={days_glob if name == column else '*'}/"
                for name in self.partition_by
            )
            + "part-*"
        )
        previous_files = set(list_paths(self.spark, self.folder, pattern))
        self.write_partitions(df, 1 if split_by_day else len(days))
        # Dynamic overwrite skips partitions that no longer have any rows, so clear them explicitly.
        stale_files = previous_files and previous_files.intersection(
            list_paths(self.spark, self.folder, pattern)
        )
        for partition in {file.rpartition("/")[0] for file in stale_files}:
            Dataset(self.spark, partition).write(df.drop(*self.partition_by).limit(0))
        return self.read(df.schema).filter(is_in_days(column, days))

    def _write(self, df: DataFrame, overwrite_mode: str, gather: bool = True) -> None:
        if self.partition_by and gather:
            # Rebalance to write one file per small partition and split skewed partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.option("partitionOverwriteMode", overwrite_mode).option(
            SUCCESS_MARKER_SETTING, True
        )
        writer.mode("overwrite").partitionBy(*self.partition_by).parquet(self.folder)
