"""Audit jobs that check the star schema's integrity and reconcile it with staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, greatest

from forecourt.feeds import sales, series
from forecourt.functions.numbers import is_finite
from forecourt.operators.frames import union_all
from forecourt.runtime import spread
from forecourt.sources.lake import Lake
from forecourt.warehouse import star, views
from forecourt.warehouse.integrity import build_integrity_report


def warehouse_integrity_check(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count the violations of every primary, natural and foreign key of the star schema.

    This job only reports violations. Use `warehouse.integrity.enforce_integrity` to fail on them.
    """
    return build_integrity_report(Lake.open(spark, data_dir, lake_dir))


def warehouse_orphan_ids(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List foreign keys with no matching dimension row, with the number of fact rows referencing each."""
    lake = Lake.open(spark, data_dir, lake_dir)
    return union_all(
        lake.read(fact.table)
        .groupBy(dimension.id)
        .agg(count("*").alias("facts"))
        .dropna()
        .join(lake.read(dimension.table), dimension.id, "left_anti")
        .selectExpr(
            f"'{fact.table}' AS table_name",
            f"'{dimension.table}' AS dimension",
            f"{dimension.id} AS missing_id",
            "facts",
        )
        for fact in star.FACTS
        for dimension in fact.dimensions
    )


def series_freshness(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report the latest observation date of each series in the delivery, staging and warehouse layers.

    Differing dates mean the layers are out of sync. `days_behind` is the warehouse's lag in days.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    responses = series.parse(spread(lake.read("series_responses")))
    layers = {
        "delivered_to": series.extract_valid_observations(responses, "series_id"),
        "staged_to": lake.read("stg_series").filter(is_finite(col("value"))),
        "loaded_to": views.observations(lake).withColumnRenamed(
            "full_date", "observation_date"
        ),
    }
    latest_dates = (
        df.dropna(subset=list(series.KEY))
        .groupBy("series_id")
        .agg(F.max("observation_date").alias(name))
        for name, df in layers.items()
    )
    return (
        union_all(latest_dates)
        .groupBy("series_id")
        .agg(*(F.max(name).alias(name) for name in layers))
        .withColumn("days_behind", datediff(greatest(*layers), "loaded_to"))
    )


def staging_warehouse_reconcile(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Reconcile staged sales with the fact table, counting missing, conflicting and mismatched keys per date.

    Both sides are unioned and aggregated by key and `units_sold`, then by key alone. Values are never
    collected into a list, so a heavily duplicated key needs no more memory than any other.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    staged = (
        lake.read("stg_sales")
        .dropna(subset=list(sales.KEY))
        .selectExpr(*sales.KEY, "units_sold", "true AS is_staged")
    )
    loaded = (
        views.read_dated_sales(lake)
        .join(views.vehicles(lake, "make", "model"), "vehicle_id")
        .selectExpr("full_date", "make", "model", "units_sold", "false")
    )
    return (
        staged.union(loaded)
        .groupBy(*sales.KEY, "units_sold")
        .agg(
            expr("bool_or(is_staged) AS staged"),
            expr("bool_or(NOT is_staged) AS loaded"),
        )
        .groupBy(*sales.KEY)
        .agg(
            expr("bool_or(staged) AS key_staged"),
            expr("bool_or(loaded) AS key_loaded"),
            expr("bool_or(staged AND loaded) AS agrees"),
            expr("count_if(staged AND units_sold IS NOT NULL) AS figures"),
        )
        .groupBy("sale_date")
        .agg(
            expr("count_if(key_staged) AS staged_keys"),
            expr("count_if(key_loaded) AS loaded_keys"),
            expr("count_if(NOT key_loaded) AS only_staged"),
            expr("count_if(NOT key_staged) AS only_loaded"),
            expr("count_if(figures > 1) AS conflicting_keys"),
            expr(
                "count_if(key_staged AND key_loaded AND NOT agrees) AS mismatched_keys"
            ),
        )
    )
