"""Streaming jobs that incrementally update tables as new data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from forecourt.feeds import recalls, sales, series
from forecourt.feeds.lookups import series_in_scope, series_scopes
from forecourt.operators.frames import skew_aware_join, union_all
from forecourt.operators.incremental import find_new_rows, deduplicate_by_key
from forecourt.runtime import materialize
from forecourt.schemas import Columns
from forecourt.sources.lake import Lake
from forecourt.sources.tables import Table
from forecourt.streaming.streams import drain, follow, replay
from forecourt.streaming.upserts import UpsertTable
from forecourt.warehouse import star, views
from forecourt.warehouse.loading import load_star_schema

LATEST_SALES_SCHEMA = {
    "sale_date": "date",
    "vehicle_make": "string",
    "vehicle_model": "string",
    "units_sold": "double",
    "snapshot": "string",
}
FIRST_OBSERVATIONS_SCHEMA = {
    "series_id": "string",
    "observation_date": "date",
    "value": "double",
    "fetch_id": "bigint",
    "fetched_at": "timestamp",
}
RECALL_ALERTS_SCHEMA = {
    "vehicle_make": "string",
    "vehicle_model": "string",
    "recall_id": "string",
    "known_vehicle": "boolean",
    "file_path": "string",
}
DAILY_FETCHES_SCHEMA = {
    "fetch_day": "date",
    "responses": "bigint",
    "succeeded": "bigint",
    "no_new_data": "bigint",
    "failed": "bigint",
    "records": "bigint",
    "failure_rate": "double",
    "last_fetched_at": "timestamp",
}

MIN_WAREHOUSE_BATCHES = 3


def stream_sheet_loader(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the latest sales figure per vehicle and month as sheet files arrive.

    The latest snapshot with a value takes precedence, with ties broken by the smallest value. An older
    snapshot that arrives late inserts missing keys but never overwrites newer data.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    target = _get_target_table(lake, "newest_sales", LATEST_SALES_SCHEMA)
    latest_sales = UpsertTable(target, sales.KEY, [desc("snapshot"), "units_sold"])
    drain(
        lake,
        "newest_sales",
        sales.figures(follow(lake, "sheet_files")),
        latest_sales.upsert,
    )
    return latest_sales.read()


def stream_series_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the first published value of each observation missing from staging, as responses arrive.

    Values are ordered by fetch time, so a late-arriving response can still replace a stored value.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    target = _get_target_table(lake, "first_observations", FIRST_OBSERVATIONS_SCHEMA)
    upsert_table = UpsertTable(target, series.KEY, ["fetched_at", "fetch_id", "value"])
    parsed = series.parse(follow(lake, "series_responses"))
    observations = series.extract_valid_observations(
        parsed, "series_id", "fetch_id", "fetched_at"
    )

    def process_batch(batch_df: DataFrame) -> None:
        earliest = materialize(
            deduplicate_by_key(batch_df, upsert_table.key, upsert_table.precedence),
            "observations",
        )
        staged = series_in_scope(lake.read("stg_series"), series_scopes(earliest))
        upsert_table.upsert(find_new_rows(earliest, staged, series.KEY))

    drain(lake, "first_observations", observations, process_batch)
    return upsert_table.read()


def stream_new_recall_alerts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each vehicle recall that is not yet in the warehouse.

    Each batch is deduplicated against the alert table, so the same alert is never emitted twice.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    alerts = _get_target_table(lake, "recall_alerts", RECALL_ALERTS_SCHEMA)
    vehicle_key = ["vehicle_make", "vehicle_model"]
    vehicles = views.vehicles(lake, "make", "model").toDF("vehicle_id", *vehicle_key)

    def process_batch(batch_df: DataFrame) -> None:
        batch_recalls = materialize(
            batch_df.groupBy(*recalls.IDENTIFIER_COLUMNS).agg(
                F.min("file_path").alias("file_path")
            ),
            "sightings",
        )
        in_id_range = col("recall_id").between(
            *batch_recalls.agg(F.min("recall_id"), F.max("recall_id")).first()
        )
        existing_facts, existing_alerts = (
            df.filter(in_id_range).join(batch_recalls, "recall_id", "left_semi")
            for df in (lake.read("fact_recalls"), alerts.read_or_empty())
        )
        matched_vehicles = vehicles.join(batch_recalls, vehicle_key, "left_semi")
        new_recalls = find_new_rows(
            batch_recalls,
            union_all(
                [existing_facts.join(matched_vehicles, "vehicle_id"), existing_alerts]
            ),
            recalls.IDENTIFIER_COLUMNS,
        )
        known_vehicles = matched_vehicles.selectExpr(
            *vehicle_key, "true AS known_vehicle"
        ).distinct()
        alerts.append(
            skew_aware_join(new_recalls, known_vehicles, vehicle_key, "left").fillna(
                {"known_vehicle": False}
            )
        )

    recall_stream = recalls.select_text_fields(
        follow(lake, "record_files"), *recalls.IDENTIFIER_COLUMNS
    ).dropna()
    drain(lake, "recall_alerts", recall_stream, process_batch)
    return alerts.read_or_empty()


def stream_sales_warehouse_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load staged sales into an empty star schema in micro-batches; return the facts with their natural keys.

    Each batch is a regular warehouse load, so surrogate keys are stable and reprocessing is idempotent.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    warehouse = Lake(spark, lake.path("streams/sales_star"))

    def process_batch(batch_df: DataFrame) -> None:
        load_star_schema(warehouse, {star.SALES: batch_df}, increments=[star.SALES])

    drain(
        lake,
        "sales_star",
        replay(lake, "stg_sales", MIN_WAREHOUSE_BATCHES),
        process_batch,
    )
    facts = views.read_dated_sales(warehouse).join(
        warehouse.read("dim_vehicle"), "vehicle_id"
    )
    return facts.select("id", *star.SALES.key, *star.SALES.named_key, "units_sold")


def stream_ingestion_monitor(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain running counts of successful, empty and failed fetches per UTC day.

    The state store holds one row per day. Counts only increase, so the row with the most
    responses is the latest one for that day.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    target = _get_target_table(lake, "daily_fetches", DAILY_FETCHES_SCHEMA)
    daily_fetches = UpsertTable(target, ["fetch_day"], [desc("responses")])
    counts = (
        series.parse(
            follow(lake, "series_responses"), series.COUNT_ONLY_OBSERVATION_SCHEMA
        )
        .groupBy(col("ingest_date").alias("fetch_day"))
        .agg(
            expr("count(*) AS responses"),
            expr("count_if(status = 'SUCCESS') AS succeeded"),
            expr("count_if(status = 'NO_NEW_DATA') AS no_new_data"),
            expr("count_if(status = 'FAILED') AS failed"),
            expr("sum(record_count) AS records"),
            expr("max(fetched_at) AS last_fetched_at"),
        )
        .withColumn("failure_rate", expr("failed / responses"))
    )
    drain(lake, "daily_fetches", counts, daily_fetches.upsert, output_mode="update")
    return daily_fetches.read().drop("responses")


def _get_target_table(lake: Lake, name: str, columns: Columns) -> Table:
    return Table(lake.spark, lake.path(f"streams/{name}"), columns)
