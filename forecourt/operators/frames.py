"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct

# Larger than the partition count of any shuffle.
ALL_PARTITIONS = 10_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a DataFrame with one row per key, while allowing Spark to split skewed partitions.

    Spark optimizes a skewed join only if both sides come directly from a shuffle, but an aggregate on
    the join keys is joined without another shuffle. Coalescing to more partitions than exist moves
    no data, but makes Spark discard the aggregate's output partitioning.
    """
    return df.join(lookup_df.coalesce(ALL_PARTITIONS), list(keys), how)


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator expression that emits one row per record of columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters on it do not re-evaluate it.

    Spark pushes a filter below a projection by inlining the projected expression, but it does not
    push filters on a generator's output below the generator.
    """
    return explode(array(expr))


def count_table_rows(tables: Mapping[str, DataFrame], count_column: str) -> DataFrame:
    """Return one row per table, with its `table_name` and its row count in `count_column`."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", f"count(*) AS {count_column}")
        for name, df in tables.items()
    )
