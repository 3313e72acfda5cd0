"""Export the star schema to a relational database for dashboards and other SQL clients."""

from __future__ import annotations

from collections.abc import Mapping

from forecourt.sources.database import DatabaseTable
from forecourt.sources.lake import Lake
from forecourt.warehouse.star import DIMENSIONS, FACTS


def export_star_schema(
    lake: Lake, url: str, options: Mapping[str, str] | None = None
) -> None:
    """Create the six tables if they do not exist and insert rows with new ids, dimensions first.

    Like the warehouse loads, the export is insert-only: updates to exported facts are not propagated.
    """
    for table in (*DIMENSIONS, *FACTS):
        df = lake.read(table.table)
        target = DatabaseTable(
            lake.spark, url, table.table, split_by=table.id, options=options or {}
        )
        target.create(like=df)
        target.append_absent(df, [table.id])
