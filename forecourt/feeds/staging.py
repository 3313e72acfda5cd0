"""Staging table appends and their load history."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from forecourt.operators.frames import union_all
from forecourt.schemas import STAGING_SCHEMAS
from forecourt.sources.lake import Lake

HISTORY_GROUPS = ("series_id", "year", "month")


def append_staged(
    lake: Lake, table_name: str, rows: DataFrame, run_time: datetime | None
) -> DataFrame:
    """Append rows to a staging table, record them in its load history and return them as written.

    Every append since the last recorded load is counted, which backfills the history if an earlier run
    stopped after appending but before recording its load.
    """
    table = lake.table(table_name)
    history = lake.table(f"{table_name}_history")
    # The append reads its input twice to sort it. Shuffling first means the upstream join runs only once.
    appended = table.append(rows.hint("rebalance"))

    unrecorded_loads = table.appends_after(history.greatest("load_no"))
    group_columns = [
        col(name) if name in table.columns else lit(None).alias(name)
        for name in HISTORY_GROUPS
    ]
    history.append(
        union_all(
            load.withColumn("load_no", lit(load_no))
            for load_no, load in unrecorded_loads.items()
        )
        .groupBy("load_no", *group_columns)
        .agg(count("*").alias("rows_loaded"))
        .withColumns(
            {
                "table_name": lit(table_name),
                "loaded_at": lit(run_time or datetime.now(UTC)),
            }
        )
    )
    return appended


def load_history(lake: Lake) -> DataFrame:
    """Return row counts per table, load and period. Grouping columns that a table lacks are null."""
    return union_all(
        lake.table(f"{name}_history").read_or_empty() for name in STAGING_SCHEMAS
    ).drop("load_no")
