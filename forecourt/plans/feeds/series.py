"""Jobs that process responses from the economic series service."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    row_number,
    transform,
)

from forecourt.feeds import fetching, series
from forecourt.feeds.landing import collect_distinct_days
from forecourt.functions.dates import to_iso_date
from forecourt.operators.sequences import fill_backward
from forecourt.runtime import spread
from forecourt.sources.lake import Lake
from forecourt.sources.service import HttpService

# One initial attempt plus two retries.
ATTEMPTS_PER_FETCH = 3


def series_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest one payload per series and UTC day, and return an audit row for every response."""
    lake = Lake.open(spark, data_dir, lake_dir)
    return series.ingest(lake, lake.read("series_responses"))


def series_validate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate that each series' payloads contain observations with date and value fields.

    This only builds a report. Use `feeds.series.enforce_valid` to fail the feed on invalid payloads.
    """
    return series.build_validation_report(
        Lake.open(spark, data_dir, lake_dir).read("series_responses")
    )


def series_transform(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Parse the latest successful payload per series and day into typed observations, and write them."""
    lake = Lake.open(spark, data_dir, lake_dir)
    responses = lake.read("series_responses")
    return series.write_cleaned(
        lake,
        series.extract_daily_observations(responses),
        collect_distinct_days(responses, "fetched_at"),
    )


def series_quality_gate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run data quality checks on staged observations for empty data, nulls and all-zero values.

    Pass the report to `operators.gates.enforce_rules` to abort a load at the first failed rule.
    """
    return series.quality_report(
        Lake.open(spark, data_dir, lake_dir).read("stg_series")
    )


def series_staging_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append new observations to staging and return them. Later revisions are ignored."""
    lake = Lake.open(spark, data_dir, lake_dir)
    return series.stage(lake, series_transform(spark, data_dir, lake.root))


def series_cleaning_counts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count each series' observations: received, kept, and dropped for an invalid date or value."""
    responses = Lake.open(spark, data_dir, lake_dir).read("series_responses")
    return (
        series.extract_typed_observations(series.parse(spread(responses)), "series_id")
        .groupBy("series_id")
        .agg(
            expr("count(*) AS observations"),
            expr("count_if(observation_date IS NULL) AS bad_date"),
            expr(
                "count_if(observation_date IS NOT NULL AND value IS NULL) AS bad_value"
            ),
            expr(
                "count_if(observation_date IS NOT NULL AND value IS NOT NULL) AS kept"
            ),
        )
    )


def series_live_fetch(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    since: date | None = None,
    service: HttpService | None = None,
) -> DataFrame:
    """Fetch every warehouse series from the service and return the status of each request.

    Requests start at `since`, falling back to the latest date in `series_state`, then to the full history.
    Responses are appended to `series_responses` for the series feed to consume. The service URL
    comes from `spark.forecourt.series.url`. If it is unset, every request fails without being sent
    and nothing is stored, because these failures are not a service outage.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    known_series = lake.read("dim_indicator").select("series_id").dropna().distinct()
    states = known_series.join(
        lake.table("series_state").read_or_empty(), "series_id", "left"
    )
    service = service or HttpService.from_settings(spark)
    responses = service(states.withColumn("since", coalesce(lit(since), "newest_date")))
    if service.url:
        lake.table("series_responses").append(responses)
    parsed = series.parse(responses, series.COUNT_ONLY_OBSERVATION_SCHEMA)
    return parsed.select(
        "series_id", "since", "http_status", "status", "record_count", "error"
    )


def series_incremental_fetch(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    service: fetching.Service | None = None,
) -> DataFrame:
    """Fetch each series incrementally from its latest staged date, and return the observations.

    If no `service` is given, the latest recorded response for each series is replayed.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    responses = lake.read("series_responses")
    requests = fetching.build_incremental_requests(responses, lake.read("stg_series"))
    return fetching.fetch_observations(
        requests, service or fetching.make_replay_service(responses)
    )


def ingestion_state(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute each series' ingestion state: last attempt, last success and latest observation date.

    The result overwrites `series_state`, which `series_live_fetch` uses to resume fetching.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    fetch_order = "struct(fetched_at, fetch_id)"
    fetch_stats = (
        series.parse(spread(lake.read("series_responses")))
        .withColumn(
            "newest_date", array_max(transform("observations.date", to_iso_date))
        )
        .groupBy("series_id")
        .agg(
            expr("count(*) AS attempts"),
            expr("count_if(status = 'FAILED') AS failures"),
            expr("max(fetched_at) AS last_attempt_at"),
            expr(f"max_by(status, {fetch_order}) AS last_status"),
            expr(
                "max(fetched_at) FILTER (WHERE status = 'SUCCESS') AS last_ingestion_at"
            ),
            expr(
                f"max_by(record_count, {fetch_order}) FILTER (WHERE status = 'SUCCESS') AS record_count"
            ),
            expr("max(newest_date) AS newest_date"),
        )
    )
    known_series = lake.read("dim_indicator").select("series_id").dropna().distinct()
    state = fetch_stats.join(known_series, "series_id", "full").fillna(
        {"attempts": 0, "failures": 0}
    )
    return lake.table("series_state").replace(state)


def series_revision_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write each observation's values and validity ranges (SCD Type 2) to `history/series_revisions`.

    Each observation is first deduplicated to one row per ingestion date to bound the window partition size.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    revision_window = Window.partitionBy(*series.KEY).orderBy("valid_from")
    versions = (
        series.extract_daily_observations(lake.read("series_responses"))
        .groupBy(*series.KEY, col("ingest_date").alias("valid_from"))
        .agg(F.min("value").alias("value"))
        .withColumn("value_before", lag("value").over(revision_window))
        .filter("value IS DISTINCT FROM value_before")
        .select(
            *series.KEY,
            row_number().over(revision_window).alias("version"),
            "value",
            "valid_from",
            lead("valid_from").over(revision_window).alias("valid_to"),
        )
    )
    return lake.publish("history/series_revisions", versions)


def fetch_failure_streaks(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List each series' outages (streaks of consecutive failed fetches) and their recovery times.

    Failures are grouped into streaks by the next response that did not fail.
    """
    responses = Lake.open(spark, data_dir, lake_dir).read("series_responses")
    attempts = series.parse(
        spread(responses), series.COUNT_ONLY_OBSERVATION_SCHEMA
    ).selectExpr(
        "series_id",
        "fetched_at",
        "fetch_id",
        "status = 'FAILED' AS failed",
        "if(status = 'FAILED', NULL, struct(fetched_at, fetch_id)) AS recovery",
    )
    return (
        fill_backward(attempts, "series_id", ["fetched_at", "fetch_id"], "recovery")
        .filter("failed")
        .groupBy("series_id", "recovery")
        .agg(
            expr("min(struct(fetched_at, fetch_id)) AS outbreak"),
            expr("max(fetched_at) AS last_failed_at"),
            expr("count(*) AS attempts"),
        )
        .selectExpr(
            "outbreak.fetch_id AS first_fetch_id",
            "series_id",
            "outbreak.fetched_at AS first_failed_at",
            "last_failed_at",
            "attempts",
            "recovery.fetched_at AS recovered_at",
            f"attempts >= {ATTEMPTS_PER_FETCH} AS retries_spent",
        )
    )
