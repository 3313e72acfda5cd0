"""Lookups of the staged rows a batch could match, so load cost scales with the batch's range, not the full history.

Each lookup starts with a filter on plain columns to allow predicate pushdown, either to Parquet, which skips
files and pages from other periods, or to the database if `staged` comes from a `DatabaseTable`.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, trunc

from forecourt.operators.incremental import filter_to_batch_periods
from forecourt.runtime import materialize

# Maximum number of series IDs in the scan's IN filter, chosen by earliest start date.
MAX_NAMED_SERIES = 64


def sales_in_scope(staged: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the staged sales whose stored year and month appear in the batch."""
    months_by_year = batch.groupBy("year").agg(collect_set("month")).collect()
    predicates = (
        (col("year") == year) & col("month").isin(months)
        for year, months in months_by_year
    )
    return staged.filter(reduce(operator.or_, predicates, lit(False)))


def recalls_in_scope(staged: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the staged recalls whose year appears in the batch."""
    return filter_to_batch_periods(staged, batch, "year")


def series_scopes(batch: DataFrame) -> DataFrame:
    """Return each `series_id` in the batch with `start_date`, its earliest observation date truncated to the month."""
    start_date = trunc(F.min("observation_date"), "month").alias("start_date")
    return materialize(batch.groupBy("series_id").agg(start_date), "series-scopes")


def series_in_scope(staged: DataFrame, scopes: DataFrame) -> DataFrame:
    """Return the staged observations on or after each series' start date in `scopes`.

    The scan reads older dates only for the earliest-starting series. A semi join then applies each exact cutoff.
    """
    earliest_scopes = scopes.orderBy("start_date", "series_id").take(
        MAX_NAMED_SERIES + 1
    )
    date_col = col("observation_date")
    earliest_ids = [scope.series_id for scope in earliest_scopes[:MAX_NAMED_SERIES]]
    # Share one date range across the listed series: a range per series makes the filter far costlier than the scan.
    predicates = [
        col("series_id").isin(earliest_ids) & (date_col >= scope.start_date)
        for scope in earliest_scopes[:1]
    ]
    predicates += [
        date_col >= scope.start_date for scope in earliest_scopes[MAX_NAMED_SERIES:]
    ]

    is_in_scope = (col("series_id") == col("scope")) & (date_col >= col("start_date"))
    candidates = staged.filter(reduce(operator.or_, predicates, lit(False)))
    return candidates.join(scopes.toDF("scope", "start_date"), is_in_scope, "left_semi")
