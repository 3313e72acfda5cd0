"""Reports on the sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    first,
    quarter,
    row_number,
    try_divide,
    year,
)

from forecourt.functions.dates import month_index, month_start, year_and_month
from forecourt.operators.frames import skew_aware_join
from forecourt.runtime import materialize
from forecourt.sources.folders import SUCCESS_MARKER_SETTING
from forecourt.sources.lake import Lake
from forecourt.warehouse import views

TOP_MODELS = 3

# A value is an outlier if it is more than OUTLIER_SPREADS median absolute deviations from its
# vehicle's median. Only vehicles with at least OUTLIER_MIN_FACTS fact rows are checked.
OUTLIER_SPREADS = 6
OUTLIER_MIN_FACTS = 12

# Spreadsheet-compatible CSV: escape quotes by doubling them and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def sales_rollup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate units, vehicles and facts by year, quarter and make, with subtotals and a grand total.

    Periods are rolled up per vehicle first. This leaves one row per vehicle in each group,
    so a plain count gives the number of distinct vehicles.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    period_columns = ["year", "quarter"]
    grouping_sets = [
        ["vehicle_id", *period_columns[:depth]]
        for depth in range(len(period_columns) + 1)
    ]
    return (
        views.sales(lake)
        .withColumns({"year": year("full_date"), "quarter": quarter("full_date")})
        .groupingSets(grouping_sets, "vehicle_id", *period_columns)
        .agg(F.sum("units_sold").alias("units"), count("*").alias("facts"))
        .join(views.vehicles(lake, "make"), "vehicle_id")
        .groupingSets(
            [[*period_columns, "make"], period_columns], *period_columns, "make"
        )
        .agg(
            F.sum("units").alias("units"),
            count("*").alias("vehicles"),
            F.sum("facts").alias("facts"),
        )
    )


def make_market_share(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute each make's monthly market share, rank and prior-year share.

    Ranking runs over each month's distinct unit totals, which bounds the window size. Even a market
    of a trillion units has under two million distinct totals, regardless of the number of makes.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    totals = (
        views.sales(lake)
        .join(views.vehicles(lake, "make"), "vehicle_id")
        .groupBy(month_index("full_date").alias("month_no"), "make")
        .agg(F.sum("units_sold").alias("units"))
    )
    monthly_sales = materialize(totals, "make-months")
    rankings = (
        monthly_sales.groupBy("month_no", "units")
        .agg(count("*").alias("makes"))
        .selectExpr(
            "month_no",
            "units",
            "try_divide(units, sum(units * makes) OVER (PARTITION BY month_no)) AS share",
            "sum(makes) OVER (PARTITION BY month_no ORDER BY units DESC) - makes AS makes_ahead",
        )
    )
    prior_year_window = (
        Window.partitionBy("make").orderBy("month_no").rangeBetween(-12, -12)
    )
    return monthly_sales.join(rankings, ["month_no", "units"]).select(
        month_start(col("month_no")).alias("month_start"),
        "make",
        "units",
        "share",
        expr("int(makes_ahead + 1) AS market_rank"),
        first("share").over(prior_year_window).alias("prior_year_share"),
    )


def top_models_by_make_year(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List the three best-selling models per make and year, with their share of the make's sales.

    Make totals use a separate aggregation rather than a window function. This lets Spark limit
    each partition to three models per make and year before the ranking shuffle.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    model_totals = (
        views.sales(lake)
        .groupBy("vehicle_id", year("full_date").alias("year"))
        .agg(F.sum("units_sold").alias("units"))
        .join(views.vehicles(lake, "make", "model"), "vehicle_id")
        .groupBy("year", "make", "model")
        .agg(F.sum("units").alias("units"))
    )
    make_totals = model_totals.groupBy("year", "make").agg(
        F.sum("units").alias("make_units")
    )
    rank_window = Window.partitionBy("year", "make").orderBy(desc("units"), "model")
    return (
        model_totals.withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {TOP_MODELS}")
        .join(make_totals, ["year", "make"])
        .withColumn("share_of_make", try_divide("units", "make_units"))
        .select("year", "make", "place", "model", "units", "share_of_make")
    )


def vehicle_sales_growth(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute each vehicle's monthly, year-to-date and trailing 12-month units, and year-over-year growth."""
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("month_no")
    ytd_window = Window.partitionBy("vehicle_id", year("month_start")).orderBy(
        "month_no"
    )
    return (
        views.read_monthly_sales(Lake.open(spark, data_dir, lake_dir))
        .withColumns(
            {
                "month_start": month_start(col("month_no")),
                "trailing_year": F.sum("units").over(
                    vehicle_window.rangeBetween(-11, 0)
                ),
                "prior_year_units": F.sum("units").over(
                    vehicle_window.rangeBetween(-12, -12)
                ),
            }
        )
        .select(
            "vehicle_id",
            "month_start",
            "units",
            F.sum("units").over(ytd_window).alias("year_to_date"),
            "trailing_year",
            "prior_year_units",
            expr(
                "if(prior_year_units > 0, (units - prior_year_units) / prior_year_units, NULL) AS growth"
            ),
        )
    )


def sales_wide_export(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export sales to `exports/sales_by_month` as CSV with a column per month, and read it back."""
    lake = Lake.open(spark, data_dir, lake_dir)
    pivot_exprs = [
        f"sum(units_sold) FILTER (WHERE month = {month}) AS m{month:02}"
        for month in range(1, 13)
    ]
    wide_sales = (
        views.sales(lake)
        .join(views.vehicles(lake, "make", "model"), "vehicle_id")
        .withColumns(year_and_month("full_date"))
        .groupBy("make", "model", "year")
        .agg(*map(expr, pivot_exprs))
    )
    output_path = lake.new_output("exports/sales_by_month")
    wide_sales.write.option(SUCCESS_MARKER_SETTING, True).options(**CSV_OPTIONS).csv(
        output_path
    )
    exported = (
        spark.read.schema(wide_sales.schema)
        .options(multiLine=True, **CSV_OPTIONS)
        .csv(output_path)
    )
    # The CSV reader parses empty strings as null. No exported make or model is null, so restore them.
    return exported.fillna({"make": "", "model": ""})


def sales_outlier_months(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Flag sales values far from their vehicle's median as likely data entry errors.

    `spread` is the median absolute deviation (MAD). The median and MAD are both exact, and are
    computed from each vehicle's value frequencies rather than its individual rows.
    """
    facts = views.sales(Lake.open(spark, data_dir, lake_dir))
    vehicle_stats = (
        facts.groupBy("vehicle_id", "units_sold")
        .agg(count("*").alias("facts"))
        .selectExpr(
            "*",
            "percentile(units_sold, 0.5, facts) OVER (PARTITION BY vehicle_id) AS median_units",
        )
        .groupBy("vehicle_id", "median_units")
        .agg(
            expr("percentile(abs(units_sold - median_units), 0.5, facts) AS spread"),
            expr("sum(facts) AS facts"),
        )
        .filter(f"facts >= {OUTLIER_MIN_FACTS} AND spread > 0")
    )
    return (
        skew_aware_join(facts, vehicle_stats, ["vehicle_id"])
        .filter(f"abs(units_sold - median_units) > {OUTLIER_SPREADS} * spread")
        .select("id", "vehicle_id", "full_date", "units_sold", "median_units", "spread")
    )
