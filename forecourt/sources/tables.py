"""Versioned Parquet tables with atomic writes.

Every write goes to a new directory `version=V/load=N` and is committed once Spark writes its
`_SUCCESS` marker. A job that fails midway therefore leaves the table unchanged, and a single load
can be read back without a full table scan. Updates are written to `version=V/revision=N`
directories and merged on read, overriding the matching rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from forecourt.operators.frames import union_all
from forecourt.operators.incremental import deduplicate_by_key
from forecourt.schemas import Columns, to_ddl
from forecourt.sources.folders import (
    SUCCESS_MARKER_SETTING,
    escape_glob,
    list_paths,
    path_exists,
)

LOAD_FOLDER_PATTERN = re.compile(r".*/version=(\w+)/(?:load|revision)=(\d+)")

# A table's initial version, depending on whether it starts from base data or starts empty.
BASE_VERSION = "base"
EMPTY_BASE_VERSION = "0"


class Load(NamedTuple):
    """A single write to a table. An overwrite starts a new version named after its load number."""

    number: int
    version: str
    folder: str

    @property
    def is_revision(self) -> bool:
        return self.folder.endswith(f"/revision={self.number}")

    @property
    def is_append(self) -> bool:
        return self.version != str(self.number) and not self.is_revision


@dataclass(frozen=True)
class Table:
    """A table with a fixed schema that supports one writer at a time.

    `base` is the path of the table's initial Parquet data, if it exists. That data is never modified,
    so the table acts as a zero-copy clone of it. The files of each load are range-partitioned
    by the `cluster_by` columns.
    """

    spark: SparkSession
    folder: str
    columns: Columns
    base: str | None = None
    cluster_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        return bool(self.paths())

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.append(self._scan())

    def read(self) -> DataFrame:
        return self._revised(self._scan(*self._existing_paths()))

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet, as before its first load."""
        return self._revised(self._scan(*self.paths()))

    def read_as_stored(self) -> DataFrame:
        """Read with the schema inferred from the files instead of the declared schema."""
        return self.spark.read.parquet(*map(escape_glob, self._existing_paths()))

    def read_after(self, load_number: int) -> DataFrame:
        """Read the rows written after `load_number`, or all rows if the table has been overwritten since."""
        _, current_loads = self._current()
        return self._scan(
            *(load.folder for load in current_loads if load.number > load_number)
        )

    def read_newest(self) -> DataFrame:
        """Read the latest non-empty load plus all revisions, since revisions can also insert rows."""
        paths = self.paths()
        revision_paths = [revision.folder for revision in self._revisions()]
        non_empty_paths = (
            [path] for path in reversed(paths[1:]) if not self._scan(path).isEmpty()
        )
        return self._scan(*next(non_empty_paths, paths[:1]), *revision_paths)

    def appends_after(self, load_number: int) -> dict[int, DataFrame]:
        """Return each append after `load_number`, keyed by load number, even if it has since been compacted."""
        appends = [
            load
            for load in self.loads()
            if load.is_append and load.number > load_number
        ]
        return {load.number: self._scan(load.folder) for load in appends}

    def greatest(self, column: str) -> int:
        """Return the maximum value of a column, or 0 if there is none."""
        return (
            self.exists() and self.read().selectExpr(f"max({column})").first()[0]
        ) or 0

    def append(self, df: DataFrame) -> DataFrame:
        """Atomically append `df` and return the rows as written."""
        version, _ = self._current()
        return self._write(df, version, self._next_number())

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`. The previous version stays current until the write commits."""
        load_number = self._next_number()
        return self._write(df, str(load_number), load_number)

    def revise(self, df: DataFrame) -> None:
        """Atomically upsert `df`, using the table's first column as the key.

        Existing files are not rewritten. Reads incur an extra join until the table is compacted.
        """
        self.create()
        self._write(df, self._current()[0], self._next_number(), "revision")

    def compact(self) -> None:
        """Rewrite the table as a single load with all revisions applied."""
        self.replace(self.read())

    def loads(self) -> list[Load]:
        """Return all committed loads, oldest first, including those of superseded versions."""
        return self._find("version=*/*=*/_SUCCESS")

    def original_loads(self) -> list[Load]:
        """Return the appends that, together with `base`, contain each row exactly once as first ingested."""
        loads = self.loads()
        if loads and loads[0].version != EMPTY_BASE_VERSION and not self._has_base():
            raise FileNotFoundError(
                f"{self.folder} began as a given table: name its data folder too"
            )
        return [load for load in loads if load.is_append]

    def last_number(self) -> int:
        """Return the latest committed load number, or 0 if there is none."""
        return max((load.number for load in self.loads()), default=0)

    def paths(self) -> list[str]:
        """Return the Parquet paths of the current version, excluding revisions."""
        version, current_loads = self._current()
        load_paths = [load.folder for load in current_loads if not load.is_revision]
        return [self.base, *load_paths] if version == BASE_VERSION else load_paths

    def _current(self) -> tuple[str, list[Load]]:
        """Return the current version and its loads."""
        loads, has_base = self.loads(), self._has_base()
        if not loads:
            return (BASE_VERSION if has_base else EMPTY_BASE_VERSION), []
        version = loads[-1].version
        if version == BASE_VERSION and not has_base:
            raise FileNotFoundError(
                f"{self.folder} only adds to a given table: name its data folder too"
            )
        return version, [load for load in loads if load.version == version]

    def _has_base(self) -> bool:
        return self.base is not None and path_exists(self.spark, self.base)

    def _revisions(self) -> list[Load]:
        if not list_paths(self.spark, self.folder, "version=*/revision=*"):
            return []
        return [load for load in self._current()[1] if load.is_revision]

    def _revised(self, df: DataFrame) -> DataFrame:
        revision_dfs = [
            self._scan(load.folder).withColumn("turn", lit(load.number))
            for load in self._revisions()
        ]
        if not revision_dfs:
            return df
        key_columns = df.columns[:1]
        revisions = union_all(revision_dfs)
        latest_revisions = deduplicate_by_key(
            revisions, key_columns, [desc("turn")]
        ).drop("turn")
        return df.join(revisions, key_columns, "left_anti").unionByName(
            latest_revisions
        )

    def _existing_paths(self) -> list[str]:
        if paths := self.paths():
            return paths
        raise FileNotFoundError(f"there is no table at {self.base or self.folder}")

    def _find(self, pattern: str) -> list[Load]:
        matches = map(
            LOAD_FOLDER_PATTERN.match, list_paths(self.spark, self.folder, pattern)
        )
        return sorted(
            Load(int(match[2]), match[1], match[0]) for match in matches if match
        )

    def _next_number(self) -> int:
        """Return the next load number, counting uncommitted loads so that no directory is written twice."""
        return 1 + max((load.number for load in self._find("version=*/*=*")), default=0)

    def _scan(self, *paths: str) -> DataFrame:
        if paths:
            return self.spark.read.schema(to_ddl(self.columns)).parquet(
                *map(escape_glob, paths)
            )
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def _write(
        self, df: DataFrame, version: str, load_number: int, write_type: str = "load"
    ) -> DataFrame:
        output_path = f"{self.folder}/version={version}/{write_type}={load_number}"
        cast_exprs = [
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        ]
        df = df.selectExpr(*cast_exprs)
        if self.cluster_by:
            df = df.orderBy(*self.cluster_by)
        df.write.option(SUCCESS_MARKER_SETTING, True).parquet(output_path)
        return self._scan(output_path)
