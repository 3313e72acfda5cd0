"""Tests for the physical plan properties that determine whether jobs scale from samples to full datasets."""

import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, spark_partition_id

from forecourt import Lake
from forecourt.catalog import discover_jobs
from forecourt.feeds import recalls, sales, series
from forecourt.feeds.runs import SALES_FEED, run_feeds
from forecourt.operators.frames import skew_aware_join
from forecourt.plans.feeds.runs import daily_run_all_feeds
from forecourt.plans.reports.sales import top_models_by_make_year
from forecourt.runtime import MAX_BROADCAST_ROWS, broadcast_if_few_rows
from forecourt.warehouse import star
from forecourt.warehouse.loading import load_staged
from tests.support import make_df, parse_utc

# Matches joins without join keys, Python execution on executors and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|MapInArrow"
    r"|windowspecdefinition\((specifiedwindowframe|\S+ ASC|\S+ DESC)"
)
REPORT_JOBS = [job for job in discover_jobs().values() if ".reports." in job.__module__]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path] = get_executed_plan(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_unscalable_plan_pattern_detects_unpartitioned_windows_and_non_equi_joins(
    large,
):
    df = large.range(5)
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_executed_plan(df.selectExpr("rank() OVER (ORDER BY id)"))
    )
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_executed_plan(df.selectExpr("sum(id) OVER ()"))
    )
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_executed_plan(df.join(df.toDF("other"), expr("id < other")))
    )


@pytest.mark.parametrize("report", REPORT_JOBS)
def test_report_plans_have_no_unscalable_operators(
    large, odd_dir, written_plans, report
):
    for plan in (get_executed_plan(report(large, odd_dir)), *written_plans.values()):
        assert not UNSCALABLE_PLAN_PATTERN.search(plan)


def test_daily_runs_avoid_broadcasts_and_full_history_scans(
    large, odd_dir, lake_dir, written_plans
):
    daily_run_all_feeds(large, odd_dir, lake_dir)
    next_sheet = (
        "export_9/a.csv",
        parse_utc("2025-10-05T12:00"),
        "Make,Model,Aug-25,Sep-25\nAcme,Bolt,1,2",
    )
    run_feeds(
        Lake.open(large, odd_dir, lake_dir),
        {SALES_FEED: make_df(large, "sheet_files", [next_sheet])},
    )
    for output_path, plan in written_plans.items():
        assert (
            not UNSCALABLE_PLAN_PATTERN.search(plan) and "Broadcast" not in plan
        ), output_path

    staging_plan = written_plans[f"{lake_dir}/staging/stg_sales/version=base/load=2"]
    fact_plan = written_plans[f"{lake_dir}/warehouse/fact_sales/version=base/load=2"]
    assert re.search(r"PushedFilters: [^\n]*In\(month", staging_plan)
    assert re.search(r"PushedFilters: [^\n]*In\(date_id", fact_plan)
    assert (
        "stg_sales/version=base/load=2" in fact_plan
        and "stg_sales.parquet" not in fact_plan
    )


def test_latest_snapshot_filter_is_pushed_down_to_scan(large, odd_dir):
    plan = get_executed_plan(
        sales.clean(
            sales.get_latest_snapshot(Lake.open(large, odd_dir).read("sheet_files"))
        )
    )
    assert "StringStartsWith(file_path,export_6)" in plan


def test_cleaning_balances_skewed_date_partition_across_all_cores(spark, lake):
    num_cores = spark.sparkContext.defaultParallelism
    # Synthetic skew: many days with one file each, followed by one day with most of the files.
    day_offsets = [*range(2 * num_cores), *[2 * num_cores] * 20 * num_cores]
    arrival_times = [
        parse_utc("2025-01-01T06:00") + timedelta(days=offset) for offset in day_offsets
    ]

    def make_files_df(suffix, body):
        rows = [
            (f"{received_at:%Y%m%d}/{i}.{suffix}", received_at, body)
            for i, received_at in enumerate(arrival_times)
        ]
        return make_df(spark, "sheet_files", rows)

    sheet_files_df = sales.landing_area(lake).land(
        make_files_df("csv", "Make,Model,Jan-20\nAcme,Bolt,1")
    )
    record_files_df = recalls.ingest(
        lake, make_files_df("json", '[{"recall_id": "R1"}]')
    )
    for df in (
        sales.unpivot_sheets(sales.get_latest_snapshot(sheet_files_df)),
        recalls.records(recalls.parse(record_files_df)),
    ):
        partition_sizes = Counter(
            row[0] for row in df.select(spark_partition_id()).collect()
        )
        assert (
            len(partition_sizes) == num_cores
            and max(partition_sizes.values()) <= 2 * partition_sizes.total() / num_cores
        )


def test_staged_rows_are_aggregated_after_anti_join_with_existing_facts(
    large, odd_dir, lake_dir, written_plans
):
    load_staged(Lake.open(large, odd_dir, lake_dir), star.SALES)
    plan = written_plans[f"{lake_dir}/warehouse/fact_sales/version=base/load=1"]
    after_join, before_join = re.split(r"Join \[vehicle_id[^\n]*LeftAnti", plan)
    assert "min(units_sold" in after_join and "min(units_sold" not in before_join


def test_json_bodies_are_parsed_in_single_plan_node(large, odd_dir):
    lake = Lake.open(large, odd_dir)
    observations_df = series.extract_daily_observations(lake.read("series_responses"))
    for df in (observations_df, recalls.clean(lake.read("record_files"))):
        assert (
            sum("parseJson" in line for line in get_executed_plan(df).splitlines()) == 1
        )


def test_rankings_apply_window_group_limit_before_shuffle(large, odd_dir):
    latest_df = series.get_latest_responses(
        Lake.open(large, odd_dir).read("series_responses"), "series_id"
    )
    for df in (latest_df, top_models_by_make_year(large, odd_dir)):
        assert re.search(
            r"Exchange[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial",
            get_executed_plan(df),
        )


def test_skew_aware_join_splits_hot_key_unlike_plain_join(large):
    large.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = large.range(100_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, 0) AS key", "id"
    )
    key_counts_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df):
        joined_df.toArrow()
        return "skew=true" in get_executed_plan(joined_df)

    assert not uses_skew_join(skewed_df.join(key_counts_df, "key"))
    assert uses_skew_join(skew_aware_join(skewed_df, key_counts_df, ["key"]))


def test_join_side_is_broadcast_only_within_row_limit(large):
    df = large.range(5)
    assert "Broadcast" in get_executed_plan(
        df.join(broadcast_if_few_rows(df, MAX_BROADCAST_ROWS), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        df.join(broadcast_if_few_rows(df, MAX_BROADCAST_ROWS + 1), "id")
    )
