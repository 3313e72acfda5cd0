"""Order-dependent calculations that avoid processing all rows of a key in a single task.

Each one splits a key's rows into consecutive blocks, computes within each block, and propagates
state between blocks through one summary row per block.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    first,
    last,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    year,
)

from forecourt.runtime import cached, materialize

# Smoothing blocks are sized so that the weight of the first row never falls below this.
MIN_WEIGHT = 1e-12

# The log of the weight at which even the largest double underflows to zero.
UNDERFLOW_LOG_WEIGHT = math.log(math.ulp(0.0)) - math.log(sys.float_info.max)


def fill_backward(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Replace each null in `value_col` with the next non-null value for the same key, if any.

    `order_by` must be unique within a key. Blocks are range partitions, which stay balanced under
    skew. They are materialized because their bounds are sampled and must not be recomputed.
    """
    with cached(df):
        partitioned_df = df.repartitionByRange(key, *order_by).withColumn(
            "block", spark_partition_id()
        )
        blocks_df = materialize(partitioned_df, "blocks")

    key_window = Window.partitionBy(key).orderBy(desc("block"))
    block_window = Window.partitionBy(key, "block").orderBy(*map(desc, order_by))
    non_null_sort_key = when(col(value_col).isNotNull(), struct(*order_by))
    next_block_value = last("head", True).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    fill_values_df = (
        blocks_df.groupBy(key, "block")
        .agg(min_by(value_col, non_null_sort_key).alias("head"))
        .select(key, "block", next_block_value.alias("carried"))
    )
    return (
        blocks_df.join(fill_values_df, [key, "block"])
        .withColumn(
            value_col, coalesce(last(value_col, True).over(block_window), "carried")
        )
        .select(*df.columns)
    )


def smooth_exponentially(
    df: DataFrame, key: str, date_col: str, value_col: str, alpha: float
) -> DataFrame:
    """Add a `smoothed` column with the exponentially weighted moving average for each key.

    It starts at the key's first value, then follows `alpha * value + (1 - alpha) * previous smoothed`.
    The recurrence is linear, so it splits into a weighted running sum within each block plus the
    block's initial state, decayed by the number of steps since the block began.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie between 0 and 1")
    decay = 1 - alpha
    block_size = max(1, int(math.log(MIN_WEIGHT) / math.log(decay)))
    block_keys = [key, "year", "part"]

    year_window = Window.partitionBy(key, "year").orderBy(date_col, value_col)
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weight = F.pow(decay, block_size - col("step"))
    blocks_df = (
        df.withColumn("year", year(date_col))
        .withColumn("place", row_number().over(year_window) - 1)
        .selectExpr(
            "*", f"place DIV {block_size} AS part", f"place % {block_size} + 1 AS step"
        )
        .select(
            "*",
            F.pow(decay, "step").alias("fade"),
            (
                F.sum(weight * alpha * col(value_col)).over(running_window) / weight
            ).alias("own"),
            F.min(value_col).over(running_window).alias("low"),
            F.max(value_col).over(running_window).alias("high"),
        )
    )
    summaries_df = blocks_df.groupBy(*block_keys).agg(
        min_by(value_col, "step").alias("opening"),
        F.max("step").alias("steps"),
        F.min("fade").alias("fade"),
        max_by("own", "step").alias("own"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    lookback = math.ceil(UNDERFLOW_LOG_WEIGHT / math.log(decay)) + block_size

    # Clamping only corrects floating-point error, so that a constant series stays constant.
    smoothed_sql = """least(greatest(history * fade + own, least(low, low_before)),
                        greatest(high, high_before)) AS smoothed"""
    return blocks_df.join(
        _compute_block_initial_states(summaries_df, key, lookback), block_keys
    ).selectExpr(*df.columns, smoothed_sql)


def _compute_block_initial_states(
    summaries_df: DataFrame, key: str, lookback: int
) -> DataFrame:
    """Return each block's initial smoothed value (`history`) and the min and max of all preceding values.

    Values more than `lookback` steps back contribute exactly zero in floating point, so excluding
    them from the aggregation changes no result and keeps the cost linear in the number of blocks.
    """
    key_window = Window.partitionBy(key).orderBy("start")
    preceding_window = key_window.rangeBetween(Window.unboundedPreceding, -1)
    initial_level = aggregate(
        collect_list(struct("fade", "own")).over(
            key_window.rangeBetween(-lookback, -1)
        ),
        first("opening").over(key_window.rangeBetween(-lookback, 0)),
        lambda acc, block: acc * block["fade"] + block["own"],
    )
    start_offset = F.sum("steps").over(
        Window.partitionBy(key).orderBy("year", "part")
    ) - col("steps")
    return summaries_df.withColumn("start", start_offset).select(
        key,
        "year",
        "part",
        initial_level.alias("history"),
        F.min("low").over(preceding_window).alias("low_before"),
        F.max("high").over(preceding_window).alias("high_before"),
    )
