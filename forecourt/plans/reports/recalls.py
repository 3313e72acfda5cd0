"""Reports that compare recalls with sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, expr, lit, year

from forecourt.feeds.recalls import IDENTIFIER_COLUMNS
from forecourt.functions.dates import month_index
from forecourt.operators.frames import skew_aware_join
from forecourt.sources.lake import Lake
from forecourt.warehouse import views

IMPACT_MONTHS = 3


def recalls_per_units_sold(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute distinct recalls per 100,000 units sold for each make and year.

    Both fact tables are aggregated by make and year before the join to avoid fan-out.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    vehicle_makes = views.vehicles(lake, "make")
    sales_totals = (
        views.sales(lake)
        .groupBy("vehicle_id", year("full_date").alias("year"))
        .agg(F.sum("units_sold").alias("units"))
        .join(vehicle_makes, "vehicle_id")
        .groupBy("make", "year")
        .agg(F.sum("units").alias("units"))
    )
    recall_counts = (
        lake.read("fact_recalls")
        .filter("recall_id IS NOT NULL AND year > 0")
        .join(vehicle_makes, "vehicle_id")
        .groupBy("make", "year")
        .agg(
            count_distinct("recall_id").alias("recalls"),
            count_distinct("vehicle_id").alias("vehicles_recalled"),
        )
    )
    return (
        sales_totals.join(recall_counts, ["make", "year"], "full")
        .fillna(0, ["units", "recalls", "vehicles_recalled"])
        .selectExpr(
            "*", "if(units > 0, 100000 * recalls / units, NULL) AS recalls_per_100k"
        )
    )


def recall_sales_impact(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compare a vehicle's mean sales in the three months before and after each recall was first ingested.

    Each recall is equi-joined on its six months, which avoids joining the vehicle's full sales history.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    vehicles = views.vehicles(lake, "make", "model").toDF(
        "vehicle_id", "vehicle_make", "vehicle_model"
    )
    month_offsets = [
        offset for offset in range(-IMPACT_MONTHS, IMPACT_MONTHS + 1) if offset
    ]
    recall_months = (
        lake.read("stg_recalls")
        .dropna(subset=[*IDENTIFIER_COLUMNS, "ingestion_date"])
        .groupBy(*IDENTIFIER_COLUMNS)
        .agg(F.min("ingestion_date").alias("first_seen"))
        .join(vehicles, ["vehicle_make", "vehicle_model"], "left")
        .withColumn("shift", explode(lit(month_offsets)))
        .withColumn("month_no", month_index("first_seen") + col("shift"))
    )
    return (
        skew_aware_join(
            recall_months,
            views.read_monthly_sales(lake),
            ["vehicle_id", "month_no"],
            "left",
        )
        .groupBy(*IDENTIFIER_COLUMNS, "first_seen")
        .agg(
            expr("coalesce(sum(facts) FILTER (WHERE shift < 0), 0) AS facts_before"),
            expr("coalesce(sum(facts) FILTER (WHERE shift > 0), 0) AS facts_after"),
            expr("sum(units) FILTER (WHERE shift < 0) AS units_before"),
            expr("sum(units) FILTER (WHERE shift > 0) AS units_after"),
        )
        .selectExpr(
            "* EXCEPT (units_before, units_after)",
            "try_divide(units_before, facts_before) AS mean_before",
            "try_divide(units_after, facts_after) AS mean_after",
        )
        .selectExpr("*", "if(mean_before > 0, mean_after / mean_before, NULL) AS ratio")
    )
