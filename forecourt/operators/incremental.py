"""Operators for idempotent incremental loads."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from forecourt.operators.frames import skew_aware_join

# Filter with an IN list up to this many periods; beyond that, use ranges split at the widest gaps.
MAX_LISTED_PERIODS = 100
MAX_GAPS = 15

# Enough buckets to number a trillion new rows with only millions of rows per bucket.
ID_BUCKETS = 65_536


def find_new_rows(
    batch_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    nullable: Sequence[str] = (),
    unique: bool = False,
) -> DataFrame:
    """Return the rows of `batch_df` whose key is not in `existing_df`, matching `nullable` keys null-safely.

    To handle skew, existing keys are deduplicated map-side, and batch rows with a hot key can be split
    across tasks. This costs an extra shuffle, which is skipped if the existing keys are `unique`.
    """

    def with_join_keys(df: DataFrame) -> DataFrame:
        # Struct equality compares fields null-safely.
        return df.selectExpr(
            "*", *(f"struct({key}) AS {key}_or_null" for key in nullable)
        )

    join_keys = [f"{key}_or_null" if key in nullable else key for key in keys]
    incoming_df = with_join_keys(batch_df)
    existing_keys_df = with_join_keys(existing_df).select(*join_keys)
    if unique:
        return incoming_df.join(existing_keys_df, join_keys, "left_anti").select(
            *batch_df.columns
        )
    return skew_aware_join(
        incoming_df, existing_keys_df.distinct(), join_keys, "left_anti"
    ).select(*batch_df.columns)


def filter_to_batch_periods(
    existing_df: DataFrame, batch_df: DataFrame, period_col: str
) -> DataFrame:
    """Keep the existing rows that may share a period with the batch, using predicate pushdown.

    `period_col` is a day, month or year, so its cardinality is bounded by the calendar. Null counts as a period.
    """
    batch_periods = {row[0] for row in batch_df.select(period_col).distinct().collect()}
    column = col(period_col)
    periods = sorted(batch_periods - {None})
    predicates = [column.isin(periods)]
    if len(periods) > MAX_LISTED_PERIODS:
        widest_gaps = sorted(pairwise(periods), key=lambda gap: gap[0] - gap[1])[
            :MAX_GAPS
        ]
        bounds = [
            periods[0],
            *(bound for gap in sorted(widest_gaps) for bound in gap),
            periods[-1],
        ]
        predicates = [
            column.between(lower, upper)
            for lower, upper in zip(bounds[::2], bounds[1::2])
        ]
    return existing_df.filter(
        reduce(operator.or_, predicates, column.isNull() & (None in batch_periods))
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    Spark applies the limit within each input partition before the shuffle, so a hot key shuffles
    only one row per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("place_in_key", row_number)
        .filter("place_in_key = 1")
        .drop("place_in_key")
    )


def generate_surrogate_key(keys: Sequence[str], existing_ids_df: DataFrame) -> Column:
    """Generate a surrogate key for each row, greater than every id in the single-column `existing_ids_df`.

    Rows are hashed into buckets by key and numbered within each bucket. Bucket `k` assigns the id
    offsets `k`, `k + ID_BUCKETS` and so on. Each task processes only its own buckets, and the
    assignment depends only on the keys, so a retried task produces the same ids.
    """
    (id_col,) = existing_ids_df.columns
    max_id = existing_ids_df.selectExpr(f"greatest(max({id_col}), 0L)").scalar()
    bucket = pmod(xxhash64(*keys), lit(ID_BUCKETS))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
    )
    return max_id + (row_number - 1) * ID_BUCKETS + bucket + 1
