"""Feed orchestration: run each feed from ingestion to staging, then load them all into the star schema.

Runs are incremental. New deliveries are detected by key, regardless of age, and their arrival dates are
marked as pending (`open_days`) before any data is written. Each run processes the landed data for all
pending dates and clears them once the warehouse load succeeds. Data left unloaded by a failed quality
gate or an interrupted run is therefore picked up by the next run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.feeds import recalls, sales, series
from forecourt.feeds.landing import (
    DELIVERY_KEY,
    LandingArea,
    collect_distinct_days,
    get_latest_deliveries,
)
from forecourt.operators.frames import explode_records
from forecourt.operators.gates import GateError, enforce_rules
from forecourt.operators.incremental import find_new_rows
from forecourt.runtime import run_concurrently
from forecourt.sources.lake import Lake
from forecourt.sources.tables import Table
from forecourt.warehouse import star
from forecourt.warehouse.loading import load_pending

log = logging.getLogger(__name__)

Days = Sequence[date]


@dataclass(frozen=True)
class Feed:
    """A feed's pipeline stages. `deliveries` names its source table and `arrival` its arrival timestamp column."""

    name: str
    deliveries: str
    arrival: str
    unlanded: Callable[[Lake, DataFrame], DataFrame]
    land: Callable[[Lake, DataFrame, Days], object]
    landed: Callable[[Lake, Days], DataFrame]
    validate: Callable[[DataFrame], None]
    transform: Callable[[Lake, DataFrame, Days], DataFrame]
    quality_report: Callable[[DataFrame], DataFrame]
    stage: Callable[[Lake, DataFrame, datetime], DataFrame]
    fact: star.Fact


@dataclass
class FeedResult:
    """Result of a feed run: the last stage reached, and either the error or the inserted fact rows."""

    feed: Feed
    stage: str = "ingest"
    error: Exception | None = None
    added_facts: DataFrame | None = None
    open_days: Days = ()


def _filter_new_files(landing_area: LandingArea, files: DataFrame) -> DataFrame:
    landed = landing_area.manifest().withColumnRenamed(
        "ingestion_timestamp_utc", "received_at"
    )
    return find_new_rows(files, landed, DELIVERY_KEY, unique=True)


def _filter_new_responses(lake: Lake, responses: DataFrame) -> DataFrame:
    return find_new_rows(
        responses,
        lake.table("fetch_history").read_or_empty(),
        ["fetch_id"],
        unique=True,
    )


def _read_landed_recalls(lake: Lake, days: Days) -> DataFrame:
    recalls.save_latest_file_state(lake)
    return recalls.get_landing_area(lake).files(days)


SALES_FEED = Feed(
    name="sales",
    deliveries="sheet_files",
    arrival="received_at",
    unlanded=lambda lake, files: _filter_new_files(
        sales.landing_area(lake), sales.filter_csv_files(files)
    ),
    land=lambda lake, files, days: sales.landing_area(lake).add(files, days),
    # Read all dates, since a snapshot may arrive over several days. Only the latest snapshot is used.
    landed=lambda lake, _days: get_latest_deliveries(
        sales.get_latest_snapshot(sales.landing_area(lake).files())
    ),
    validate=sales.enforce_valid,
    transform=lambda lake, snapshot, _days: sales.transform(lake, snapshot),
    quality_report=sales.quality_report,
    stage=sales.stage,
    fact=star.SALES,
)
SERIES_FEED = Feed(
    name="series",
    deliveries="series_responses",
    arrival="fetched_at",
    unlanded=_filter_new_responses,
    land=series.ingest,
    landed=series.landed_payloads,
    validate=series.enforce_valid,
    transform=series.transform,
    quality_report=series.quality_report,
    stage=series.stage,
    fact=star.MACRO,
)
RECALL_FEED = Feed(
    name="recalls",
    deliveries="record_files",
    arrival="received_at",
    unlanded=lambda lake, files: _filter_new_files(
        recalls.get_landing_area(lake), recalls.filter_json_files(files)
    ),
    land=lambda lake, files, days: recalls.get_landing_area(lake).add(files, days),
    landed=_read_landed_recalls,
    validate=partial(recalls.enforce_valid, skip_malformed=True),
    transform=recalls.transform,
    quality_report=recalls.quality_report,
    stage=recalls.stage,
    fact=star.RECALLS,
)
FEEDS = (SALES_FEED, SERIES_FEED, RECALL_FEED)


def run_feeds(
    lake: Lake, deliveries: Mapping[Feed, DataFrame], run_time: datetime | None = None
) -> list[FeedResult]:
    """Load deliveries into the warehouse and append each feed's result to the `run_log` table.

    Feeds share no tables before the warehouse load, so they run concurrently through staging and
    fail independently. Gate failures are returned in the results, while unexpected errors are
    re-raised after the other feeds have loaded. Every stage is idempotent, so rerun with the same
    deliveries to recover from a failure.
    """
    run_time = run_time or datetime.now(UTC)
    steps = [
        partial(_run_to_staging, lake, *delivery, run_time)
        for delivery in deliveries.items()
    ]
    results = run_concurrently(lake.spark, steps)
    _load_warehouse(lake, [result for result in results if not result.error])
    _append_run_log(lake, results, run_time)
    for result in results:
        if result.error and not isinstance(result.error, GateError):
            raise result.error
    return results


def open_days(lake: Lake, feed: Feed) -> set[date]:
    """Return the feed's delivery dates that are still pending a warehouse load."""
    return {
        row.day for row in _get_pending_days_table(lake, feed).read_or_empty().collect()
    }


def skip_days(lake: Lake, feed: Feed, days: Collection[date]) -> None:
    """Clear pending dates without loading them, so an unfixable delivery does not block later runs."""
    _set_pending_days(lake, feed, open_days(lake, feed).difference(days))


def _get_pending_days_table(lake: Lake, feed: Feed) -> Table:
    return lake.table(f"{feed.name}_open_days")


def _set_pending_days(lake: Lake, feed: Feed, days: Collection[date]) -> None:
    date_literals = ", ".join(f"'{day}'" for day in days)
    days_df = lake.spark.range(1, numPartitions=1).selectExpr(
        f"explode(array({date_literals})) AS day"
    )
    _get_pending_days_table(lake, feed).replace(days_df)


def _land_new_deliveries(lake: Lake, feed: Feed, deliveries: DataFrame) -> Days:
    """Land new deliveries and return all pending dates."""
    new_days = collect_distinct_days(feed.unlanded(lake, deliveries), feed.arrival)
    days = sorted(open_days(lake, feed).union(new_days))
    if new_days:
        _set_pending_days(lake, feed, days)
        # New deliveries are already identified by key. This lower bound only lets the scan skip older bodies.
        recent = deliveries.filter(
            col(feed.arrival) >= datetime.combine(new_days[0], time.min, UTC)
        )
        feed.land(lake, feed.unlanded(lake, recent), new_days)
    return days


def _run_to_staging(
    lake: Lake, feed: Feed, deliveries: DataFrame, run_time: datetime
) -> FeedResult:
    result = FeedResult(feed)
    try:
        result.open_days = _land_new_deliveries(lake, feed, deliveries)
        # A feed that has never received a delivery skips this early return and fails validation.
        if not result.open_days and _get_pending_days_table(lake, feed).exists():
            return FeedResult(feed, "warehouse")
        landed = feed.landed(lake, result.open_days)
        result.stage = "validate"
        feed.validate(landed)
        result.stage = "transform"
        batch = feed.transform(lake, landed, result.open_days)
        result.stage = "quality"
        enforce_rules(feed.quality_report(batch), f"cleaned {feed.name}")
        result.stage = "staging"
        feed.stage(lake, batch, run_time)
        result.stage = "warehouse"
    except Exception as error:
        result.error = error
    return result


def _load_warehouse(lake: Lake, staged_results: list[FeedResult]) -> None:
    try:
        added_facts = load_pending(
            lake, *(result.feed.fact for result in staged_results)
        )
        run_concurrently(
            lake.spark,
            [
                partial(_set_pending_days, lake, result.feed, [])
                for result in staged_results
                if result.open_days
            ],
        )
    except Exception as error:
        for result in staged_results:
            result.error = error
    else:
        for result in staged_results:
            result.added_facts = added_facts[result.feed.fact]


def _append_run_log(lake: Lake, results: list[FeedResult], run_time: datetime) -> None:
    for result in results:
        if result.error:
            log.error(
                "%s feed stopped at %s: %s",
                result.feed.name,
                result.stage,
                result.error,
            )
    entries = explode_records(
        {
            "run_time": run_time,
            "feed": result.feed.name,
            "stage": result.stage,
            "status": "FAILED" if result.error else "SUCCESS",
            "detail": str(
                result.error or ("" if result.open_days else "no new deliveries")
            ),
        }
        for result in results
    )
    lake.table("run_log").append(lake.spark.range(1, numPartitions=1).select(entries))
