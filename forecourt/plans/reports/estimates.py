"""Approximate aggregations over staging tables. Each uses a single scan and shuffles only sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
    year,
)

from forecourt.functions.dates import year_and_month
from forecourt.operators.frames import union_all
from forecourt.sources.lake import Lake

# 2 ** 14 HyperLogLog registers give a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 1_000

STAGING_KEYS = {
    "stg_sales": ("vehicle_make", "vehicle_model"),
    "stg_series": ("series_id",),
    "stg_recalls": ("vehicle_make", "vehicle_model"),
}

# With this many counters, the count error is below 0.1 percent of all rows. A 0.75 percent threshold
# therefore keeps every key with at least 1 percent of the rows and none with under 0.5 percent.
HOT_KEY_COUNTERS = 4_096
HOT_KEY_SHARE = 0.0075


def approx_distinct_vehicles(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct vehicles sold per month, per year and overall.

    The monthly HyperLogLog sketches are written to `marts/vehicle_sketches` and can be merged
    with `hll_union_agg` to get an estimate for any other range of months.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    vehicle_hash = xxhash64("vehicle_make", "vehicle_model")
    monthly_sketches = (
        lake.read("stg_sales")
        .dropna(subset=["sale_date", "vehicle_make", "vehicle_model"])
        .filter("units_sold > 0")
        .withColumns(year_and_month("sale_date"))
        .groupBy("year", "month")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(vehicle_hash, DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    sketches = lake.publish("marts/vehicle_sketches", monthly_sketches)
    return sketches.rollup("year", "month").agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("vehicles"),
    )


def approx_units_quantiles(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate the p50, p90 and p99 of staged units per make and year, for setting thresholds."""
    return (
        Lake.open(spark, data_dir, lake_dir)
        .read("stg_sales")
        .dropna(subset=["sale_date", "vehicle_make", "units_sold"])
        .groupBy("vehicle_make", year("sale_date").alias("year"))
        .agg(
            count("*").alias("row_count"),
            F.min("units_sold").alias("min_units"),
            percentile_approx("units_sold", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "q"
            ),
            F.max("units_sold").alias("max_units"),
        )
        .selectExpr(
            "* EXCEPT (q, max_units)",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
            "max_units",
        )
    )


def approx_staging_hot_keys(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find hot keys: vehicles and series that account for roughly 1 percent or more of a staging table."""
    lake = Lake.open(spark, data_dir, lake_dir)
    hot_keys = union_all(
        _find_frequent_keys(lake.read(name).select(*key_columns).dropna()).withColumn(
            "table_name", lit(name)
        )
        for name, key_columns in STAGING_KEYS.items()
    )
    return hot_keys.select(
        "table_name",
        "vehicle_make",
        "vehicle_model",
        "series_id",
        "estimated_rows",
        "table_rows",
    )


def _find_frequent_keys(keys: DataFrame) -> DataFrame:
    """Find frequent keys with a top-k sketch. Keys are serialized to JSON because it takes a single value."""
    max_keys = int(2 / HOT_KEY_SHARE)
    return (
        keys.selectExpr("to_json(struct(*)) AS key")
        .selectExpr(
            f"approx_top_k(key, {max_keys}, {HOT_KEY_COUNTERS}) AS top",
            "count(*) AS table_rows",
        )
        .selectExpr("inline(top) AS (key, estimated_rows)", "table_rows")
        .filter(f"estimated_rows >= {HOT_KEY_SHARE} * table_rows")
        .withColumn("key", from_json("key", keys.schema))
        .select("key.*", "estimated_rows", "table_rows")
    )
