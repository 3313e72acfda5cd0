"""Vehicle sales models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from forecourt.functions.dates import month_index, month_start
from forecourt.operators.clustering import k_means
from forecourt.operators.raking import estimate_gaps
from forecourt.operators.statistics import fit_least_squares
from forecourt.plans.models.evaluation import report_quality
from forecourt.runtime import broadcast_if_few_rows, materialize
from forecourt.sources.lake import Lake
from forecourt.warehouse import views

FORECAST_YEAR = 2024

# Minimum months a year needs to contribute to seasonality, and the recent months used to estimate the level.
MIN_SEASON_MONTHS = 6
LEVEL_MONTHS = 6

NUM_SEGMENTS = 4
PREDICTOR_SERIES = ("JOBLESS", "BASERATE", "SENTIMENT")
MIN_REGRESSION_MONTHS = 36


def vehicle_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    year: int = FORECAST_YEAR,
) -> DataFrame:
    """Forecast monthly sales in `year` for vehicles already on sale, using only earlier years.

    Forecasts are written to `models/sales_forecast`. Their error against the year's actuals is
    reported alongside that of a naive baseline that repeats the previous December's sales.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    start_month = year * 12
    monthly_sales = views.read_monthly_sales(lake)
    actuals = monthly_sales.filter(
        f"month_no BETWEEN {start_month} AND {start_month + 11}"
    )
    forecasts = (
        _fit_level_and_seasonality(
            monthly_sales.filter(f"month_no < {start_month}"), start_month
        )
        .selectExpr("*", "posexplode(seasons) AS (ahead, season)")
        .withColumn("month_no", col("ahead") + start_month)
        .join(actuals, ["vehicle_id", "month_no"], "left")
        .select(
            "vehicle_id",
            month_start(col("month_no")).alias("month_start"),
            expr("greatest(expm1(level + season), 0D) AS forecast_units"),
            col("units").alias("actual_units"),
            "december_units",
        )
    )
    published = lake.publish("models/sales_forecast", forecasts)
    metrics = published.selectExpr(
        "count(actual_units) AS held_out_months",
        "avg(abs(actual_units - forecast_units)) AS mean_absolute_error",
        "avg(abs(actual_units - december_units)) AS baseline_mean_absolute_error",
    )
    report_quality(lake, "sales_forecast", metrics)
    return published.drop("december_units")


def sales_gap_imputation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Impute missing monthly sales as the product of the vehicle's level and the market's level.

    Months with zero or negative units count as reported: they are excluded from the fit and not imputed.
    """
    monthly_sales = materialize(
        views.read_monthly_sales(Lake.open(spark, data_dir, lake_dir)), "vehicle-months"
    )
    return (
        estimate_gaps(
            monthly_sales.filter("units > 0"), "vehicle_id", "month_no", "units"
        )
        .join(
            monthly_sales.filter("units <= 0"), ["vehicle_id", "month_no"], "left_anti"
        )
        .select(
            "vehicle_id",
            month_start(col("month_no")).alias("month_start"),
            col("estimate").alias("estimated_units"),
        )
    )


def vehicle_season_segments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Cluster vehicles into four segments by their seasonal sales profile.

    K-means is initialized from each vehicle's peak quarter. The mean profile of each segment
    is written to `models/season_profiles`.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    month_columns = {f"m{month:02}": month for month in range(1, 13)}
    mean_exprs = [
        f"avg(units_sold) FILTER (WHERE month = {month}) AS {name}"
        for name, month in month_columns.items()
    ]
    profiles = (
        views.sales(lake)
        .filter("units_sold > 0")
        .withColumn("month", F.month("full_date"))
        .groupBy("vehicle_id")
        .agg(*map(expr, mean_exprs))
        .dropna()
        .selectExpr(
            "*",
            f"{' + '.join(month_columns)} AS total",
            f"array({', '.join(month_columns)}) AS means",
        )
        .selectExpr(
            "vehicle_id",
            *(f"{name} / total AS {name}" for name in month_columns),
            "int(array_position(means, array_max(means))) AS peak_month",
        )
    )
    initial_cluster = expr(f"(peak_month - 1) * {NUM_SEGMENTS} DIV 12")
    clusters = k_means(
        materialize(profiles, "season-profiles"),
        list(month_columns),
        initial_cluster,
        NUM_SEGMENTS,
    )
    segments = clusters.withColumnRenamed("cluster", "segment")
    mean_profiles = segments.groupBy("segment").agg(
        count("*").alias("vehicles"), *(avg(name).alias(name) for name in month_columns)
    )
    lake.publish("models/season_profiles", mean_profiles)
    return segments.select("vehicle_id", "segment", "distance", "peak_month")


def make_macro_regression(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Regress each make's monthly sales per model on prior-month unemployment, interest rate and sentiment."""
    lake = Lake.open(spark, data_dir, lake_dir)
    predictors = [series_id.lower() for series_id in PREDICTOR_SERIES]
    latest_value_exprs = [
        expr(
            f"max_by(value, full_date) FILTER (WHERE series_id = '{series_id}') AS {name}"
        )
        for series_id, name in zip(PREDICTOR_SERIES, predictors)
    ]
    lagged_indicators = (
        views.observations(lake)
        .filter(col("series_id").isin(*PREDICTOR_SERIES))
        .groupBy((month_index("full_date") + 1).alias("month_no"))
        .agg(*latest_value_exprs)
        .dropna()
    )
    train_df = (
        views.sales(lake)
        .join(views.vehicles(lake, "make"), "vehicle_id")
        .groupBy("make", month_index("full_date").alias("month_no"))
        .agg(avg("units_sold").alias("mean_units"))
        .join(
            broadcast_if_few_rows(lagged_indicators, lake.read("dim_date").count()),
            "month_no",
        )
    )
    fits = fit_least_squares(train_df, "make", "mean_units", predictors)
    return fits.filter(f"points >= {MIN_REGRESSION_MONTHS}").withColumnRenamed(
        "points", "months"
    )


def _fit_level_and_seasonality(
    history: DataFrame, forecast_start_month: int
) -> DataFrame:
    """Fit a log-scale `level` and twelve seasonal effects (`seasons`) per vehicle with `december_units`.

    A seasonal effect is the month's mean deviation from the annual mean. Deviations are clipped to limit
    the impact of data entry errors, and a zero pseudo-observation shrinks the effects for short histories.
    The level is the median of the most recent months after seasonal adjustment.
    """
    # Sum in a fixed order so floating-point results are identical across runs.
    ordered_frame = (
        "ORDER BY month_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    year_window = f"OVER (PARTITION BY vehicle_id, year {ordered_frame})"
    month_window = f"OVER (PARTITION BY vehicle_id, month {ordered_frame})"
    deviation_expr = f"""if(count(size) {year_window} >= {MIN_SEASON_MONTHS} AND size IS NOT NULL,
                      least(greatest(size - avg(size) {year_window}, -1), 1), NULL)"""
    seasonal_effect = f"coalesce(sum(distance) {month_window}, 0) / (count(distance) {month_window} + 1)"
    monthly_effects = ", ".join(
        f"coalesce(max(if(month = {month}, season, NULL)), 0)" for month in range(12)
    )
    is_recent = f"month_no >= {forecast_start_month - LEVEL_MONTHS}"
    return (
        history.repartition("vehicle_id")
        .selectExpr("*", "month_no DIV 12 AS year", "pmod(month_no, 12) AS month")
        .selectExpr("*", "if(units >= 0, log1p(units), NULL) AS size")
        .selectExpr("*", f"{deviation_expr} AS distance")
        .selectExpr("*", f"{seasonal_effect} AS season")
        .groupBy("vehicle_id")
        .agg(
            expr(
                f"max(units) FILTER (WHERE month_no = {forecast_start_month - 1}) AS december_units"
            ),
            expr(
                f"coalesce(median(size - season) FILTER (WHERE {is_recent}), 0) AS level"
            ),
            expr(f"array({monthly_effects}) AS seasons"),
        )
        .filter("december_units IS NOT NULL")
    )
