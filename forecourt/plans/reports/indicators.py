"""Reports on economic indicators and their relationship to sales."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    unix_date,
    when,
)

from forecourt.functions.dates import month_index, month_start
from forecourt.operators.frames import skew_aware_join, union_all
from forecourt.operators.sequences import smooth_exponentially
from forecourt.operators.statistics import correlation
from forecourt.runtime import broadcast_if_few_rows, materialize
from forecourt.sources.lake import Lake
from forecourt.warehouse import views

# Maps each headline series ID to its dashboard column.
HEADLINE_SERIES = {
    "JOBLESS": "unemployment_rate",
    "PRICES": "cpi",
    "BASERATE": "interest_rate",
    "OUTPUT": "gdp",
    "SENTIMENT": "consumer_sentiment",
}

# Weekly series have no observation exactly one year earlier, so look back up to this many extra days.
YEAR_AGO_TOLERANCE_DAYS = 6
SMOOTHING_ALPHA = 0.3
LEAD_MONTHS = (0, 1, 3, 6)
MIN_PAIRED_MONTHS = 24


def macro_monthly_panel(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Resample every series to monthly frequency, forward-filling missing months.

    Each observed month is exploded up to the next one, which avoids building and joining a date spine.
    """
    monthly = materialize(
        views.read_monthly_observations(Lake.open(spark, data_dir, lake_dir)),
        "series-months",
    )
    max_month = monthly.selectExpr("max(month_no)").scalar()
    next_observed_month = lead("month_no").over(
        Window.partitionBy("series_id").orderBy("month_no")
    )
    return (
        monthly.withColumn("held_until", coalesce(next_observed_month - 1, max_month))
        .selectExpr("*", "explode(sequence(month_no, held_until)) AS grid_month")
        .select(
            "series_id",
            month_start(col("grid_month")).alias("month_start"),
            "value",
            "observed_on",
            expr("if(grid_month = month_no, observations, 0) AS observations"),
        )
    )


def indicator_changes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute each observation's period-over-period and year-over-year percentage change.

    The window runs over each series' distinct dates, so its size is bounded regardless of fact row count.
    """
    observations = materialize(
        views.observations(Lake.open(spark, data_dir, lake_dir)), "observations"
    )
    series_window = Window.partitionBy("series_id").orderBy("day")

    def get_value_as_of(days_back: int) -> Column:
        return last("value").over(
            series_window.rangeBetween(-days_back - YEAR_AGO_TOLERANCE_DAYS, -days_back)
        )

    # A one-year offset is either 365 or 366 days, so two fixed window frames replace an as-of join.
    spans_leap_day = expr("datediff(full_date, add_months(full_date, -12)) = 366")
    prior_values = (
        _deduplicate_daily_observations(observations)
        .withColumn("day", unix_date("full_date"))
        .select(
            "series_id",
            "full_date",
            lag("value").over(series_window).alias("previous_value"),
            when(spans_leap_day, get_value_as_of(366))
            .otherwise(get_value_as_of(365))
            .alias("year_ago_value"),
        )
    )
    return skew_aware_join(
        observations, prior_values, ["series_id", "full_date"]
    ).selectExpr(
        "*",
        "try_divide(100 * (value - previous_value), abs(previous_value)) AS change_pct",
        "try_divide(100 * (value - year_ago_value), abs(year_ago_value)) AS yearly_pct",
    )


def series_trend_smoothing(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply exponential smoothing to each indicator's full history, one step per observation."""
    observations = views.observations(Lake.open(spark, data_dir, lake_dir))
    return smooth_exponentially(
        observations, "series_id", "full_date", "value", SMOOTHING_ALPHA
    )


def sales_macro_extract(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    headline_series: Mapping[str, str] = HEADLINE_SERIES,
) -> DataFrame:
    """Write `marts/sales_macro`: sales facts enriched with make, model and indicators as of the sale date.

    Indicators are looked up once per date rather than once per fact row.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    series_ids = list(headline_series)
    observations = views.observations(lake).filter(col("series_id").isin(series_ids))
    date_spine = views.read_calendar(lake).select(
        "full_date", explode(lit(series_ids)).alias("series_id")
    )
    series_window = Window.partitionBy("series_id").orderBy("full_date")
    pivot_exprs = [
        F.max(when(col("series_id") == series_id, col("value"))).alias(column)
        for series_id, column in headline_series.items()
    ]
    indicators_by_date = (
        _deduplicate_daily_observations(union_all([observations, date_spine]))
        .withColumn("value", last("value", ignorenulls=True).over(series_window))
        .groupBy("full_date")
        .agg(*pivot_exprs)
    )
    enriched_sales = (
        views.read_dated_sales(lake)
        .join(lake.read("dim_vehicle"), "vehicle_id", "left")
        .join(
            broadcast_if_few_rows(indicators_by_date, lake.read("dim_date").count()),
            "full_date",
        )
        .select(
            "id", "full_date", "make", "model", "units_sold", *headline_series.values()
        )
    )
    return lake.publish("marts/sales_macro", enriched_sales)


def sales_leading_indicators(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Correlate each series with total market sales zero, one, three and six months later."""
    lake = Lake.open(spark, data_dir, lake_dir)
    market_sales = (
        views.sales(lake)
        .groupBy(month_index("full_date").alias("sales_month"))
        .agg(F.sum("units_sold").alias("units"))
        .withColumn("lag_months", explode(lit(list(LEAD_MONTHS))))
        .selectExpr("sales_month - lag_months AS month_no", "lag_months", "units")
    )
    max_rows = lake.read("dim_date").count() * len(LEAD_MONTHS)
    return (
        views.read_monthly_observations(lake)
        .join(broadcast_if_few_rows(market_sales, max_rows), "month_no")
        .groupBy("series_id", "lag_months")
        .agg(
            count("*").alias("months"),
            correlation("value", "units").alias("correlation"),
        )
        .filter(f"months >= {MIN_PAIRED_MONTHS}")
    )


def _deduplicate_daily_observations(observations: DataFrame) -> DataFrame:
    return observations.groupBy("series_id", "full_date").agg(
        F.min("value").alias("value")
    )
