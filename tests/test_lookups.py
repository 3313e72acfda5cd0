"""Tests that incremental loads read only the staged rows that could match the incoming batch."""

from itertools import pairwise

import pyarrow.parquet as pq
from pyspark.sql.functions import lit, month

from forecourt import Lake
from forecourt.feeds import lookups
from forecourt.warehouse import star
from forecourt.warehouse.loading import load_staged
from tests.support import day, make_df, collect_sorted, count_scanned_rows


def monthly(spark, num_names):
    """Return ten years of monthly rows for each of `num_names` names, not globally sorted by date."""
    return (
        spark.range(120 * num_names)
        .selectExpr(
            "add_months(DATE '2010-01-01', int(id % 120)) AS day",
            "string(id DIV 120) AS name",
            "year(day) AS year",
        )
        .withColumn("month", month("day"))
    )


def test_single_month_batch_skips_files_from_other_periods(scattered, lake_dir):
    lake = Lake.open(scattered, None, lake_dir)
    sales_df = monthly(scattered, 20).selectExpr(
        "*", "day AS sale_date", "'Acme' AS vehicle_make", "name AS vehicle_model"
    )
    lake.table("stg_sales").append(sales_df.withColumn("units_sold", lit(1)))
    load_staged(lake, star.SALES)

    for table, period_col in (("stg_sales", "sale_date"), ("fact_sales", "date_id")):
        periods_per_file = sorted(
            pq.read_table(path, partitioning=None)[period_col].to_pylist()
            for path in lake.read(table).inputFiles()
        )
        assert len(periods_per_file) == 8 and all(
            max(earlier) <= min(later) for earlier, later in pairwise(periods_per_file)
        )

    in_scope_df = lookups.sales_in_scope(
        lake.read("stg_sales"), make_df(scattered, "year int, month int", [(2019, 12)])
    )
    assert (
        count_scanned_rows(in_scope_df, "stg_sales") < 2400 / 5
        and in_scope_df.count() == 20
    )


def test_old_observation_widens_lookup_range_only_for_its_series(spark):
    staged_df = monthly(spark, 100).selectExpr(
        "day AS observation_date", "name AS series_id"
    )
    batch_rows = [(day("2019-12-15"), str(series_id)) for series_id in range(90)] + [
        (day("2010-02-20"), "7")
    ]
    scopes = lookups.series_scopes(
        make_df(spark, "observation_date date, series_id string", batch_rows)
    )

    counts_by_series = dict(
        collect_sorted(
            lookups.series_in_scope(staged_df, scopes).groupBy("series_id").count()
        )
    )
    assert counts_by_series == {
        str(series_id): 119 if series_id == 7 else 1 for series_id in range(90)
    }
