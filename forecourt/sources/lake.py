"""The data lake: a single root directory for all job output."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.runtime import new_scratch_path, run_concurrently
from forecourt.schemas import CLUSTERED_BY, SCHEMAS_BY_LAYER, STORED_TABLES
from forecourt.session import apply_job_settings
from forecourt.sources.datasets import Dataset
from forecourt.sources.folders import list_paths
from forecourt.sources.tables import Table


@dataclass(frozen=True)
class Lake:
    """Tables and datasets under `root`, overlaid on the read-only `<table>.parquet` data in `base`."""

    spark: SparkSession
    root: str
    base: str | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str | None, lake_dir: str | None = None
    ) -> Lake:
        """Open `lake_dir`, or a new scratch directory, as a working copy of the tables in `data_dir`.

        The lake stores only changes relative to `data_dir`, so always reopen it with the same `data_dir`.
        """
        apply_job_settings(spark)
        return cls(
            spark, (lake_dir or new_scratch_path(spark, "lake")).rstrip("/"), data_dir
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        for layer, schemas in SCHEMAS_BY_LAYER.items():
            if name in schemas:
                base_path = self.base and f"{self.base.rstrip('/')}/{name}.parquet"
                table_path = self.path(f"{layer}/{name}")
                return Table(
                    self.spark,
                    table_path,
                    schemas[name],
                    base_path,
                    CLUSTERED_BY.get(name, ()),
                )
        raise KeyError(f"no table is called {name}")

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def create_tables(self) -> None:
        """Create any missing staging, dimension and fact tables."""
        run_concurrently(
            self.spark, [self.table(name).create for name in STORED_TABLES]
        )

    def dataset(
        self, name: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()
    ) -> Dataset:
        """Return a dataset at a fixed path, which reruns overwrite in full or by partition."""
        return Dataset(self.spark, self.path(name), partition_by, sort_by)

    def new_output(self, name: str) -> str:
        """Return a timestamped path for a new version of an output. Earlier versions remain readable."""
        return self.path(f"{name}/run={datetime.now(UTC):%Y%m%dT%H%M%S%f}")

    def latest_output(self, name: str) -> str:
        """Return the path of the latest completed version of an output (a dataset or a saved model)."""
        completion_markers = list_paths(
            self.spark, self.path(name), "run=*/{_SUCCESS,metadata}"
        )
        if not completion_markers:
            raise FileNotFoundError(f"nothing has been written to {self.path(name)}")
        return completion_markers[-1].rpartition("/")[0]

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as a new version of an output and read it back."""
        return Dataset(self.spark, self.new_output(name), partition_by).replace(df)
