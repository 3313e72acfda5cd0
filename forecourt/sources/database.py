"""JDBC source and sink for relational database tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from forecourt.operators.incremental import find_new_rows, filter_to_batch_periods
from forecourt.runtime import materialize

DATABASE_URL_SETTING = "spark.forecourt.database.url"
BATCH_ROWS = 10_000
WRITE_ATTEMPTS = 3


def embedded_database_url() -> str:
    """Return the URL of a new in-memory Derby database, visible only within this process (e.g. in local mode)."""
    return f"jdbc:derby:memory:forecourt{uuid.uuid4().hex};create=true"


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table read in parallel, range-partitioned on the numeric or date column `split_by`.

    `options` holds additional Spark JDBC options, such as `user` and `password`.
    """

    spark: SparkSession
    url: str
    name: str
    split_by: str
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self, like: DataFrame) -> None:
        """Create an empty table with the schema of `like` if the table does not exist."""
        self._write(like.limit(0), self.name, "ignore")

    def read(self) -> DataFrame:
        column = self._quoted(self.split_by)
        bounds_query = (
            f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {self.name}"
        )
        lower_bound, upper_bound = self._reader().load(query=bounds_query).first()
        if lower_bound is None:
            return self._reader().load(dbtable=self.name)
        return self._reader().load(
            dbtable=self.name,
            partitionColumn=self.split_by,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=self.connections,
        )

    def append_absent(
        self, batch: DataFrame, keys: Sequence[str], period_column: str | None = None
    ) -> None:
        """Append the rows whose key is not already in the table.

        Keys are compared in Spark with exact, null-safe equality, regardless of the database's collation.
        If `period_column` names one of the keys, only the batch's periods are read from the database.
        """
        existing = (
            filter_to_batch_periods(self.read(), batch, period_column)
            if period_column
            else self.read()
        )
        self.append(
            materialize(
                find_new_rows(batch, existing, keys, nullable=keys), "database-batch"
            )
        )

    def append(self, df: DataFrame) -> None:
        """Append a materialized DataFrame atomically and exactly once.

        Tasks commit independently, and a task is retried if its executor is lost just after it commits.
        Rows therefore go to a staging table, which is copied in one statement if its row count matches.
        """
        columns = ", ".join(map(self._quoted, df.columns))
        expected_count = df.count()
        for _ in range(WRITE_ATTEMPTS):
            staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
            self._write(df.limit(0), staging_table, "errorifexists")
            try:
                self._write(df, staging_table, "append")
                if (
                    self._reader()
                    .load(query=f"SELECT COUNT(*) AS n FROM {staging_table}")
                    .first()[0]
                    == expected_count
                ):
                    self._execute(
                        f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
                    )
                    return
            finally:
                self._execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"{self.name}: the rows did not arrive exactly once in {WRITE_ATTEMPTS} attempts"
        )

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url, fetchsize=BATCH_ROWS, **self.options
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.options(batchsize=BATCH_ROWS, numPartitions=self.connections)
        writer.jdbc(self.url, table, mode, dict(self.options))

    def _execute(self, statement: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.options)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)
