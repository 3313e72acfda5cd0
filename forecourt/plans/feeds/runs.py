"""Jobs that run feeds end to end, from raw deliveries to the warehouse."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from forecourt.feeds import recalls, sales, series
from forecourt.feeds.runs import (
    FEEDS,
    RECALL_FEED,
    SALES_FEED,
    SERIES_FEED,
    Feed,
    run_feeds,
)
from forecourt.functions.dates import utc_day
from forecourt.operators.frames import count_table_rows, union_all
from forecourt.runtime import materialize
from forecourt.schemas import STORED_TABLES, to_ddl
from forecourt.sources.lake import Lake
from forecourt.warehouse.loading import lookup_natural_keys

FIRST_RUN_CUTOFF = datetime(2025, 12, 31, 12, tzinfo=UTC)


def daily_run_all_feeds(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load all three feeds into the shared star schema and return the row count change for each stored table.

    Only deliveries that have not been loaded yet are processed. A feed that fails a gate changes no table
    and does not block the others. Its name, stage and failed rule are logged and stored in the `run_log` table.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    counts_before_df = _count_table_rows(lake, "rows_before")
    run_feeds(
        lake,
        {feed: lake.table(feed.deliveries).read_or_empty() for feed in FEEDS},
        run_time,
    )
    return counts_before_df.join(
        _count_table_rows(lake, "rows_after"), "table_name"
    ).selectExpr(
        "table_name",
        "rows_before",
        "rows_after - rows_before AS rows_added",
        "rows_after",
    )


def daily_run_next_day(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cut_off: datetime = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Run the feeds on deliveries before `cut_off`, then on all deliveries, and report what the second run adds.

    The result has one row per stored table, and one per delivery day of each raw and cleaned dataset.
    The two runs share no state other than what is persisted in the lake.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    deliveries = {feed: lake.table(feed.deliveries).read_or_empty() for feed in FEEDS}
    run_feeds(
        lake,
        {
            feed: df.filter(col(feed.arrival) < cut_off)
            for feed, df in deliveries.items()
        },
    )
    first_run_df = materialize(_count_lake_rows(lake), "holdings").toDF(
        "held", "held_day", "rows_first"
    )

    run_feeds(Lake.open(spark, data_dir, lake.root), deliveries)
    second_run_df = _count_lake_rows(lake).toDF(
        "dataset", "delivery_day", "rows_second"
    )
    joined_df = second_run_df.join(
        first_run_df, expr("dataset = held AND delivery_day <=> held_day"), "left"
    ).fillna({"rows_first": 0})
    return joined_df.selectExpr(
        "dataset",
        "delivery_day",
        "rows_first",
        "rows_second - rows_first AS rows_added",
        "rows_second",
    )


def sales_feed_run(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the latest sales sheet into the warehouse and return the inserted facts (empty if a gate fails)."""
    return _run_single_feed(Lake.open(spark, data_dir, lake_dir), SALES_FEED)


def series_feed_run(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the series responses into the warehouse and return the inserted facts (empty if a gate fails)."""
    return _run_single_feed(Lake.open(spark, data_dir, lake_dir), SERIES_FEED)


def recall_feed_run(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the recall records into the warehouse and return the inserted facts (empty if a gate fails)."""
    return _run_single_feed(Lake.open(spark, data_dir, lake_dir), RECALL_FEED)


def _run_single_feed(lake: Lake, feed: Feed) -> DataFrame:
    (result,) = run_feeds(lake, {feed: lake.read(feed.deliveries)})
    inserted_df = (
        lake.table(feed.fact.table).read_or_empty().limit(0)
        if result.error
        else result.added_facts
    )
    return lookup_natural_keys(lake, feed.fact, inserted_df)


def _count_table_rows(lake: Lake, count_col: str) -> DataFrame:
    """Count the rows in each stored table.

    Each read is pinned to the table's current loads, so the counts do not change if evaluated later.
    """
    return count_table_rows(
        {name: lake.table(name).read_or_empty() for name in STORED_TABLES}, count_col
    )


def _count_lake_rows(lake: Lake) -> DataFrame:
    """Count the rows in each stored table, and the rows per day in each incremental dataset."""
    core_types = {
        name: "double" if kind == "number" else "string"
        for name, kind in recalls.CORE_FIELDS.items()
    }
    records_df = recalls.get_cleaned_dataset(lake).read(
        to_ddl(core_types | {"year": "int", "ingestion_date": "date"})
    )
    dates_by_dataset = {
        "raw_sales": sales.landing_area(lake).files().select(utc_day("received_at")),
        "raw_recalls": recalls.get_landing_area(lake)
        .files()
        .select(utc_day("received_at")),
        "raw_series": series.landed_payloads(lake).select("ingest_date"),
        "cleaned_series": series.cleaned_dataset(lake)
        .read("series_id string, ingest_date date")
        .select("ingest_date"),
        "cleaned_recalls": records_df.distinct().select("ingestion_date"),
    }
    dates_df = union_all(
        df.toDF("day").withColumn("table_name", lit(name))
        for name, df in dates_by_dataset.items()
    )
    return union_all(
        [
            dates_df.groupBy("table_name", "day").count(),
            _count_table_rows(lake, "count"),
        ]
    )
