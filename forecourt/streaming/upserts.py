"""A keyed table for streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from forecourt.operators.incremental import deduplicate_by_key
from forecourt.sources.tables import Table


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the first row per key, ordered by `precedence`, across all upserts.

    Upserts are idempotent and independent of batch order. Each upsert writes only its own batch,
    and keys are deduplicated across loads on read. The table is compacted every `max_loads`
    batches, so reads stay cheap without a rewrite per batch.
    """

    table: Table
    key: Sequence[str]
    precedence: Sequence[Column | str]
    max_loads: int = 16

    def upsert(self, df: DataFrame) -> None:
        self.table.append(deduplicate_by_key(df, self.key, self.precedence))
        if len(self.table.paths()) > self.max_loads:
            self.table.replace(self.read())

    def read(self) -> DataFrame:
        df = self.table.read_or_empty()
        if len(self.table.paths()) > 1:
            return deduplicate_by_key(df, self.key, self.precedence)
        return df
