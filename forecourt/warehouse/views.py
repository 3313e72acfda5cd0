"""Facts joined to their dimensions, used as the input to every report and model.

No join hints are used. Spark broadcasts a dimension if its files are small enough, and otherwise
shuffles and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from forecourt.functions.dates import month_index
from forecourt.functions.numbers import is_finite
from forecourt.sources.lake import Lake


def read_calendar(lake: Lake) -> DataFrame:
    return (
        lake.read("dim_date")
        .filter("full_date IS NOT NULL")
        .select("date_id", "full_date")
    )


def read_dated_sales(lake: Lake) -> DataFrame:
    """Return sales facts with a non-null `full_date`, regardless of `units_sold`."""
    return lake.read("fact_sales").join(read_calendar(lake), "date_id")


def sales(lake: Lake) -> DataFrame:
    """Return sales facts with non-null `full_date` and `units_sold`, including negative units (returns)."""
    return read_dated_sales(lake).filter("units_sold IS NOT NULL")


def read_monthly_sales(lake: Lake) -> DataFrame:
    """Aggregate `units` and `facts` by `vehicle_id` and `month_no`: at most twelve rows per vehicle per year."""
    by_month = sales(lake).groupBy(
        "vehicle_id", month_index("full_date").alias("month_no")
    )
    return by_month.agg(F.sum("units_sold").alias("units"), count("*").alias("facts"))


def vehicles(lake: Lake, *columns: str) -> DataFrame:
    """Return `vehicle_id` and the given columns, dropping rows where any of them is null."""
    return lake.read("dim_vehicle").select("vehicle_id", *columns).dropna()


def observations(lake: Lake) -> DataFrame:
    """Return `series_id`, `full_date` and `value` for macro facts with a finite value."""
    indicators = lake.read("dim_indicator").filter("series_id IS NOT NULL")
    return (
        lake.read("fact_macro")
        .filter(is_finite(col("value")))
        .join(read_calendar(lake), "date_id")
        .join(indicators, "indicator_id")
        .select("series_id", "full_date", "value")
    )


def read_monthly_observations(lake: Lake) -> DataFrame:
    """Return the latest `value`, its date and the observation count per `series_id` and `month_no`."""
    by_month = observations(lake).groupBy(
        "series_id", month_index("full_date").alias("month_no")
    )
    return by_month.agg(
        max_by("value", "full_date").alias("value"),
        F.max("full_date").alias("observed_on"),
        count("*").alias("observations"),
    )
